"""Score documents by cross-entropy difference between two n-gram models.

One model is built from the target documents, the other from all documents.
Both predict a word from the one before it and fall back on how common the
word is.  They are matched: they share one vocabulary, every word of the
corpus, and the second one's counts are scaled to the size of the first.  A document's score is the mean difference of its words' losses:
the lower, the more it reads like the target.

The models are never gathered in one place.  Documents are dealt into groups
of a few MB; a group sends each of its different words and word pairs once to
the task that counts them, and gets their corpus counts back.  So a common
word costs one entry per group, and every task's share stays bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.llm.mixing import WORD
from cyclekit.llm.words import SPACED_LOWER, windows, word_chunks
from cyclekit.operators.joins import broadcast_if_small

GROUP_BYTES = 4 << 20  # text of documents that are counted and scored together
SLICE_BYTES = 24 << 20  # text whose words and pairs one counting step holds
PAIR_PRIOR, WORD_PRIOR = 5.0, 1000.0  # how many observations the fallback counts as


class Grams:
    """The words and word pairs of some texts; ``keys`` lists the different ones, as 48-bit hashes in ascending order."""

    def __init__(self, texts: pa.ChunkedArray):
        column = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
        found, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for row, end, _, words in word_chunks(column, SPACED_LOWER):
            found.append(words.hashes)
            rows.append(np.repeat(np.arange(row, end), np.diff(words.offsets)))
        words, self.word_text = np.concatenate(found), np.concatenate(rows)
        self.second = np.flatnonzero(self.word_text[1:] == self.word_text[:-1]) + 1  # words with one before them
        pairs = windows(words, 2)[self.second - 1]
        self.text = np.concatenate((self.word_text, self.word_text[self.second]))
        self.keys, self.place = np.unique(np.concatenate((words, pairs)) >> np.uint64(16), return_inverse=True)

    def own_counts(self) -> np.ndarray:
        """How often each occurrence's word or pair occurs in its own text."""
        _, at, n = np.unique(self.text * len(self.keys) + self.place, return_inverse=True, return_counts=True)
        return n[at]


def _narrow(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _wide(counts: bytes, n: int) -> np.ndarray:
    return np.frombuffer(counts, f"<u{len(counts) // n}")


def _short(sums: np.ndarray) -> np.ndarray:
    """The upper halves of 32-bit floats: exact up to 256, within 1 % beyond."""
    return (sums.astype("<f4").view("<u4") >> 16).astype("<u2")


def _long(sums: bytes) -> np.ndarray:
    return (np.frombuffer(sums, "<u2").astype("<u4") << 16).view("<f4").astype(np.float64)


def _six_bytes(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _keys(six: bytes) -> np.ndarray:
    keys = np.zeros((len(six) // 6, 8), dtype=np.uint8)
    keys[:, :6] = np.frombuffer(six, np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


_ASKED = pa.schema([("group", pa.int64()), ("slice", pa.int64()), ("keys", pa.binary()), ("n", pa.binary()), ("n_target", pa.binary())])
_TOLD = pa.schema([("group", pa.int64()), ("slice", pa.int64()), ("n", pa.binary()), ("n_target", pa.binary())])


def _ask(docs: pa.Table, slices: int) -> pa.Table:
    """A group's different words and pairs with their counts in it, by the slice that sums them."""
    grams = Grams(docs.column("text"))
    n = np.bincount(grams.place, minlength=len(grams.keys)).astype(np.int64)
    is_target = docs.column("target").to_numpy()
    n_target = np.bincount(grams.place, is_target[grams.text], minlength=len(grams.keys)).astype(np.int64)
    cuts = np.searchsorted((grams.keys >> np.uint64(16)) * np.uint64(slices) >> np.uint64(32), np.arange(slices + 1))
    group = docs.column("group")[0].as_py()
    return _packed([(group, i, _six_bytes(grams.keys[a:b]), _narrow(n[a:b]), _narrow(n_target[a:b]))
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b], _ASKED)


def _tell(asked: pa.Table) -> pa.Table:
    """The corpus counts of a slice's words and pairs, for every group that asked, in its order."""
    parts = [_keys(k) for k in asked.column("keys").to_pylist()]
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    told = []
    for name in ("n", "n_target"):
        counts = np.concatenate([_wide(c, len(p)) for c, p in zip(asked.column(name).to_pylist(), parts, strict=True)])
        sums = _short(np.bincount(place, counts, minlength=len(keys)))
        told.append([part.tobytes() for part in np.split(sums[place], cuts)])
    return _packed(list(zip(asked.column("group").to_pylist(), asked.column("slice").to_pylist(), *told, strict=True)), _TOLD)


def _score(docs: pa.Table, told: pa.Table, n_words: int, n_target_words: int) -> pa.Table:
    """Mean losses of a group's documents, each judged by the counts of all others."""
    grams = Grams(docs.column("text"))
    told = told.sort_by("slice")
    own, is_target = grams.own_counts(), docs.column("target").to_numpy()[grams.text]
    n, n_target = (_long(b"".join(told.column(c).to_pylist()))[grams.place]
                   for c in ("n", "n_target"))
    words = len(grams.word_text)
    sizes = np.bincount(grams.word_text, minlength=len(docs))
    # a word that no other document has counts as the one unknown word, seen once
    common = np.maximum(n[:words] - own[:words], 1) / (n_words + 1)
    # the background's counts are scaled to the target's size, so both models trust their counts alike
    scale = min(1.0, n_target_words / max(n_words, 1))
    losses = []
    for counts in (np.maximum(n_target - own * is_target, 0), np.maximum(n - own, 0) * scale):
        chance = (counts[:words] + WORD_PRIOR * common) / (n_target_words + WORD_PRIOR)
        before = counts[grams.second - 1]
        chance[grams.second] = (counts[words:] + PAIR_PRIOR * chance[grams.second]) / (before + PAIR_PRIOR)
        losses.append(np.bincount(grams.word_text, -np.log(chance), minlength=len(docs)) / np.maximum(sizes, 1))
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": sizes, "target_loss": losses[0], "background_loss": losses[1],
                     "loss_difference": losses[0] - losses[1]})


def loss_differences(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its words, mean loss under both models, and their difference.

    ``target_ids`` (doc_id) names the target documents.  A document's own
    words are left out of the counts that judge it.  A null or empty text
    scores 0 throughout; repeated rows are scored each.
    """
    # a list of ids that is small enough goes to the texts, so that they are not shuffled for it
    known = broadcast_if_small(target_ids.select("doc_id").distinct().withColumn("known", F.lit(1)))
    marked = docs.select("doc_id", "text").join(known, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("known", F.lit(0)).alias("target"))
    words = F.regexp_count("text", F.lit(WORD))
    size = marked.agg(F.sum(F.octet_length("text")).alias("bytes"), F.sum(words).alias("words"),
                      F.sum(words * F.col("target")).alias("target_words")).first()
    groups, slices = (1 + (size["bytes"] or 0) // most for most in (GROUP_BYTES, SLICE_BYTES))
    grouped = marked.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("long")).groupBy("group")

    def ask(docs: pa.Table) -> pa.Table:
        return _ask(docs, slices)

    asked = grouped.applyInArrow(ask, "group long, slice long, keys binary, n binary, n_target binary")
    told = asked.groupBy("slice").applyInArrow(_tell, "group long, slice long, n binary, n_target binary")
    kind = dict(docs.dtypes)["doc_id"]
    n_words, n_target_words = size["words"] or 0, size["target_words"] or 0

    def score(docs: pa.Table, told: pa.Table) -> pa.Table:
        return _score(docs, told, n_words, n_target_words)

    return grouped.cogroup(told.groupBy("group")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, loss_difference double")


def domain_scores(spark, base_dir: str) -> DataFrame:
    """Every document's likeness to the documents labelled good."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return loss_differences(spark.read.parquet(f"{base_dir}/documents.parquet"),
                            labels.where("quality = 1 and toxic = 0"))
