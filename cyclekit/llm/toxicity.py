"""Score documents for toxicity with two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models over the letters of words: they predict each byte
of a word from the seven before it.  What a model has not seen often it takes
from backoff counts that both share, so a rare form of an insult scores by
the stem it has in common with known ones.  A word's log-likelihoods are
compared relative to its length.  A document is judged by its three most toxic
words, so ordinary text around an insult doesn't hide it, against its number
of different words, since long texts hold odd words by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclekit.llm.words import ALPHANUMERIC_LOWER, Words, word_chunks

TOXIC = 0.7  # least score of a document that counts as toxic
DISCOUNT = 0.75  # taken from every count and given to what was not seen
STRONGEST = 3  # words that speak for a document
# weights of these words' difference, of the logarithm of the number of words, and an offset, where few ratings say otherwise
USUAL = np.array([1.0, -0.7, -2.0])
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] = FOLD[97:123]


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, gram) for every byte of every word and its end; a gram is eight bytes in one number.

    Seven zero bytes stand before each word and one after it.
    """
    sizes = ends - starts
    first = np.cumsum(sizes + 8) - sizes - 1  # places of the words in a buffer of padded words
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    padded = np.zeros(int((sizes + 8).sum()), dtype=np.uint64)
    padded[first[word] + at] = FOLD[data[starts[word] + at]]
    for width in (1, 2, 4):  # every place takes up the bytes before it
        padded[width:] |= padded[:-width] << np.uint64(8 * width)
    places = np.concatenate((first[word] + at, first + sizes))
    return np.concatenate((word, np.arange(len(sizes)))), padded[places].view(np.int64)


def _distinct_by_text(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of every different word; (text, word) for every different word of every text, in order."""
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return first, *np.divmod(np.unique(text * len(first) + which), max(1, len(first)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each gram occurs in a run of toxic and of ordinary texts, counting a text's repeated words once."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for row, end, data, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            first, text, which = _distinct_by_text(words)
            is_toxic = toxic[row:end][text] == 1
            word, grams = word_grams(data, words.starts[first], words.ends[first])
            keys, place = np.unique(grams, return_inverse=True)
            counts = [np.bincount(place, np.bincount(which[of], minlength=len(first))[word], len(keys)).astype(np.int64)
                      for of in (is_toxic, ~is_toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, counts)], names=["gram", "toxic", "ordinary"])


def likelihood_differences(counts: DataFrame) -> DataFrame:
    """How much likelier toxic text is to go on as each gram does, as a difference of logarithms.

    ``counts`` holds (gram, toxic, ordinary).  Rows with ``is_new`` hold, for
    seven bytes, the difference for any byte that was never seen after them.
    ``weight`` tells how much would be lost without the row.
    """
    rows = counts.select("*", F.shiftrightunsigned("gram", 8).alias("context"), F.shiftleft("gram", 8).alias("tail"),
                         F.shiftleft(F.shiftrightunsigned("gram", 8), 16).alias("middle"))
    # the shared backoff: in how many different places a shorter gram occurs
    rows = rows.withColumn("shared", F.count("*").over(Window.partitionBy("tail")) / F.count("*").over(Window.partitionBy("middle")))
    after = Window.partitionBy("context")
    known, new = [], []
    for kind in ("toxic", "ordinary"):
        total = F.sum(kind).over(after)
        left = F.when(total > 0, DISCOUNT * F.count_if(F.col(kind) > 0).over(after) / total).otherwise(1.0)
        seen = F.when(total > 0, F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0)
        known.append(F.log(seen + left * F.col("shared")))
        new.append(F.log(left))
    rows = rows.select("gram", "context", (known[0] - known[1]).alias("known"), (new[0] - new[1]).alias("new"))
    return rows.select("gram", F.lit(False).alias("is_new"), F.col("known").alias("difference"), F.abs(F.col("known") - F.col("new")).alias("weight")).unionAll(
        rows.select("context", F.lit(True), "new", F.abs("new")).distinct())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_scale(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights that turn features into chances (logistic regression); with few rows they stay near the usual ones."""
    scale = USUAL.copy()
    steepest = np.linalg.inv(features.T @ features / 4 + np.eye(len(scale)))  # no step can overshoot with this bound
    for _ in range(2000):
        scale = scale - steepest @ (features.T @ (_sigmoid(features @ scale) - toxic) + scale - USUAL)
    return scale


def _scale_features(difference: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack((difference, np.log1p(n_words), np.ones(len(difference))))


@dataclass
class ToxicityModel:
    """Differences by gram and for new bytes by context, both in ascending order, and the scale that turns them into scores."""

    known: tuple[np.ndarray, np.ndarray]
    new: tuple[np.ndarray, np.ndarray]
    scale: np.ndarray

    @classmethod
    def fit(cls, rated: DataFrame, max_grams: int = 1 << 21) -> ToxicityModel:
        """Fit on ``rated`` (doc_id, text, toxic of 0 or 1); a fifth of the ids sets the scale.

        The model keeps the ``max_grams`` rows that tell most, so its size is bounded.
        """
        part = F.pmod(F.xxhash64("doc_id"), F.lit(5))
        counts = (rated.where(part > 0).select("text", F.col("toxic").cast("int")).mapInArrow(_count, "gram long, toxic long, ordinary long")
                  .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
        table = likelihood_differences(counts).orderBy(F.desc("weight"), "gram", "is_new").limit(max_grams).toArrow().sort_by("gram")
        parts = [table.filter(pc.equal(table.column("is_new"), is_new)) for is_new in (False, True)]
        model = cls(*((part.column("gram").to_numpy(), part.column("difference").to_numpy()) for part in parts), USUAL)
        tried = score_documents(rated.where(part == 0), model, "toxic").select("difference", "n_different", "toxic").toArrow()
        features = _scale_features(tried.column("difference").to_numpy(), tried.column("n_different").to_numpy())
        model.scale = fit_scale(features, tried.column("toxic").to_numpy())
        return model

    def word_differences(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word: how much likelier toxic text has it, by the root of its length (as chance differences grow)."""
        word, grams = word_grams(data, starts, ends)
        found = np.zeros(len(grams))
        rest = np.arange(len(grams))
        for (keys, values), wanted in ((self.known, grams), (self.new, (grams.view(np.uint64) >> np.uint64(8)).view(np.int64))):
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted[rest]), len(keys) - 1)
                hit = keys[at] == wanted[rest]
                found[rest[hit]] = values[at[hit]]
                rest = rest[~hit]
        return np.bincount(word, found, len(starts)) / np.sqrt(ends - starts + 1)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        difference, n_different, expression = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int64), [None] * len(batch)
        for row, end, data, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            first, text, word = _distinct_by_text(words)
            n_different[row:end] = np.bincount(text, minlength=end - row)
            values = model.value.word_differences(data, words.starts[first], words.ends[first])[word]
            telling = np.flatnonzero(values > 0)
            telling = telling[np.lexsort((word[telling], -values[telling], text[telling]))]
            text = text[telling]
            new = np.flatnonzero(np.diff(text, prepend=-1))
            strongest = np.arange(len(text)) - np.repeat(new, np.diff(new, append=len(text))) < STRONGEST
            difference[row:end] = np.bincount(text[strongest], values[telling][strongest], end - row)
            for i, w in zip(text[new], first[word[telling[new]]], strict=True):
                expression[row + i] = data[words.starts[w]:words.ends[w]].tobytes().decode()
        score = _sigmoid(_scale_features(difference, n_different) @ model.value.scale)
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), pa.array(difference), pa.array(n_different), pa.array(score), pa.array(expression, pa.string())],
            names=[*kept, "difference", "n_different", "score", "expression"])


def score_documents(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """Per document (doc_id, text): its toxicity from 0 to 1 and the word that decided it.

    Returns doc_id, the columns named in ``keep``, the strongest words'
    difference, the number of different words, score and expression.  A text
    that is null, empty or without words has the difference 0 and no
    expression; repeated rows are scored each.
    """
    docs = docs.select("doc_id", *keep, "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.drop("text").dtypes)
    return docs.mapInArrow(partial(_score, model=shared), f"{kinds}, difference double, n_different long, score double, expression string")


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_rated: int = 20_000) -> ToxicityModel:
    """Fit on the documents of up to ``max_rated`` ids in ``labels`` (doc_id, toxic), chosen by a hash of the id.

    An id that is labelled twice counts as toxic if one label says so; rows with a null are left out.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))
    return ToxicityModel.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def toxicity_scores(spark, base_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out from learning, to measure the scores on."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_from_labels(docs, spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "expression")
