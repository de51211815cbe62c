"""Grade documents with an ordinal regression on hashed text features.

Ratings are grades on one scale.  All grades share one weight per feature,
and ordered thresholds cut the weighted sum into grades, so a document gets
a probability for "this grade or better" at every threshold.

Features are whether a word, a word beginning or a word ending occurs, and
how much the words repeat.  Only features whose presence goes clearly with a
grade in the rated sample carry weight; ordinary vocabulary does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cyclekit.llm.words import SPACED_LOWER, Words, mix, word_chunks

BUCKETS = 1 << 20
KEEP = 0.5  # least chance of being good
FIT_ROWS = 500  # rated texts whose features are unpacked at once
FOLD = np.arange(256, dtype=np.uint64)
FOLD[65:91] = FOLD[97:123]


def _features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every feature occurrence."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    found, last = [words.hashes], len(data) - 1
    for kind, (length, at_end) in enumerate(((4, False), (5, False), (3, True)), 1):
        part = np.full(len(text), kind, dtype=np.uint64)
        for i in range(length):
            at = words.ends - 1 - i if at_end else words.starts + i
            inside = (at >= words.starts) & (at < words.ends)
            part = part << np.uint64(8) | np.where(inside, FOLD[data[np.clip(at, 0, last)]], np.uint64(0))
        found.append(mix(part))
    # how often a text's words occur on average, in steps of a quarter of a doubling
    counts = np.diff(words.offsets)
    distinct = np.zeros(len(counts), dtype=np.int64)
    if len(text):
        order = np.lexsort((words.hashes, text))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(text[order]) != 0) | (words.hashes[order[1:]] != words.hashes[order[:-1]])
        distinct = np.bincount(text[order[new]], minlength=len(counts))
    some = np.flatnonzero(counts)
    repeats = mix((4 * np.log2(counts[some] / distinct[some])).astype(np.uint64) + np.uint64(1 << 40))
    return (np.concatenate([*[text] * len(found), some]),
            (np.concatenate([*found, repeats]) >> np.uint64(44)).astype(np.int64))


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, words in word_chunks(batch.column("text"), SPACED_LOWER):
            text, bucket = _features(data, words)
            pairs = np.unique(text * BUCKETS + bucket)
            offsets = np.searchsorted(pairs, np.arange(end - row + 1) * BUCKETS).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade").slice(row, end - row),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array((pairs % BUCKETS).astype(np.int32)))],
                names=["grade", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(grades: np.ndarray, rows: np.ndarray, features: np.ndarray, n_features: int, levels: int,
                penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by gradient descent (Adam) on the cumulative-link likelihood."""
    weights = np.zeros(n_features)
    # thresholds are a first value and positive gaps, kept as logarithms
    cut = np.concatenate(([-1.0], np.zeros(levels - 2)))
    state = [np.zeros(n_features + levels - 1) for _ in range(2)]
    for step in range(1, steps + 1):
        theta = np.cumsum(np.concatenate((cut[:1], np.exp(cut[1:]))))
        score = np.bincount(rows, weights[features], minlength=len(grades))
        # P(grade <= k) = sigmoid(theta_k - score), with 0 and 1 at the ends
        below = np.column_stack((np.zeros(len(grades)), _sigmoid(theta - score[:, None]), np.ones(len(grades))))
        at = np.arange(len(grades))
        upper, lower = below[at, grades + 1], below[at, grades]
        chance = np.maximum(upper - lower, 1e-9)
        du, dl = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_theta = np.array([du[grades == k].sum() - dl[grades == k + 1].sum() for k in range(levels - 1)]) / len(grades)
        d_cut = np.cumsum(d_theta[::-1])[::-1] * np.concatenate(([1.0], np.exp(cut[1:])))
        d_weights = np.bincount(features, (dl - du)[rows], minlength=n_features) / len(grades) - penalty * weights
        slope = np.concatenate((d_weights, d_cut))
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights += move[:n_features]
        cut += move[n_features:]
    return weights, np.cumsum(np.concatenate((cut[:1], np.exp(cut[1:]))))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every list element."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()


def _fit(batches: Iterator[pa.RecordBatch], levels: int, most: int) -> Iterator[pa.RecordBatch]:
    parts = [part.slice(at, FIT_ROWS) for part in batches for at in range(0, len(part), FIT_ROWS)]
    buckets = weights = np.zeros(0)
    theta = np.arange(1.0 - levels, 0.0)
    if parts:
        grades = np.concatenate([part.column("grade").to_numpy() for part in parts]).astype(np.int64)
        seen = np.zeros((levels, BUCKETS))  # texts of each grade with the feature
        for part in parts:
            rows, found = _flat(part.column("features"))
            for k in range(levels):
                seen[k] += np.bincount(found[part.column("grade").to_numpy()[rows] == k], minlength=BUCKETS)
        share, strength = seen.sum(axis=0) / len(grades), np.zeros(BUCKETS)
        for k in range(levels):
            n = max(1, int((grades == k).sum()))
            strength = np.maximum(strength, np.abs(seen[k] / n - share) / np.sqrt(share * (1 - share) / n + 1e-12))
        strength[(seen.sum(axis=0) < 5) | (strength < 5)] = 0
        buckets = np.sort(np.argsort(-strength, kind="stable")[:min(most, int((strength > 0).sum()))])
        place = np.full(BUCKETS, -1)
        place[buckets] = np.arange(len(buckets))
        kept, first = [], 0
        for part in parts:
            rows, found = _flat(part.column("features"))
            used = place[found] >= 0
            kept.append((rows[used] + first, place[found[used]]))
            first += len(part)
        rows, features = (np.concatenate(x) for x in zip(*kept, strict=True))
        weights, theta = fit_ordinal(grades, rows, features, len(buckets), levels)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.tolist()], pa.list_(t)) for x, t in ((buckets, pa.int64()), (weights, pa.float64()), (theta, pa.float64()))],
        names=["buckets", "weights", "theta"])


class OrdinalGrader:
    """A fitted model: a weight per feature bucket and the thresholds between grades."""

    def __init__(self, weights: np.ndarray, theta: np.ndarray):
        self.weights, self.theta = weights, theta

    @classmethod
    def fit(cls, rated: DataFrame, levels: int, most_features: int = 8192) -> OrdinalGrader:
        """Fit on ``rated`` (text, grade from 0 to levels - 1), a bounded sample that one task holds."""
        row = (rated.select("text", F.col("grade").cast("int")).mapInArrow(_feature_lists, "grade int, features array<int>")
               .repartition(1).mapInArrow(partial(_fit, levels=levels, most=most_features),
                                          "buckets array<long>, weights array<double>, theta array<double>").first())
        weights = np.zeros(BUCKETS, dtype=np.float32)
        if row["buckets"]:
            weights[row["buckets"]] = row["weights"]
        return cls(weights, np.array(row["theta"]))

    def scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        text, bucket = _features(data, words)
        used = self.weights[bucket] != 0
        pairs = np.unique(text[used] * BUCKETS + bucket[used])
        return np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], minlength=len(words.offsets) - 1)


def _grade(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [model.value.scores(data, words) for _, _, data, words in word_chunks(batch.column("text"), SPACED_LOWER)]
        above = _sigmoid(np.concatenate(parts)[:, None] - model.value.theta) if parts else np.zeros((0, 1))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
            names=[*batch.schema.names, "expected_grade", "top_probability"])


def grade_documents(docs: DataFrame, model: OrdinalGrader) -> DataFrame:
    """Add ``expected_grade`` and ``top_probability`` (of the highest grade) to ``docs``.

    Input columns of these names are replaced.  A null or empty text has no
    features and gets the grade of a text without anything remarkable.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(docs.schema.fields + [StructField(c, DoubleType()) for c in ("expected_grade", "top_probability")])
    return docs.mapInArrow(partial(_grade, model=shared), schema)


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_rated: int = 20_000) -> OrdinalGrader:
    """Fit on up to ``max_rated`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id, quality and toxic (0 or 1).  Toxic text is grade
    0, other text of low quality 1, good text 2; rows with a null are left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    sample = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "grade").limit(max_rated))
    return OrdinalGrader.fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), levels=3)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = KEEP) -> DataFrame:
    """The documents that are good with at least the given probability, with their own columns."""
    return (grade_documents(docs.select(F.struct("*").alias("row"), "text"), fit_from_labels(docs, labels))
            .where(F.col("top_probability") >= threshold).select("row.*"))


def graded_documents(spark, base_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of being good, and whether it is kept."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return (grade_documents(docs.select("doc_id", "text"), model).drop("text")
            .withColumn("kept", F.col("top_probability") >= KEEP))
