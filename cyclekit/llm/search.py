"""Rank documents for search queries, exactly, from an index of posting lists.

The index is a table of segments, each with the words of a few MB of text:
which documents have a word and how often.  A query meets a segment in two
steps.  Its rare words are taken term by term: their short lists are summed
into one list of scores.  That list then counts as a single word beside the
common ones, whose long lists are gone through document by document: what a
list can add at most is known, so documents that can't reach the best ones
found so far are never looked up in it.

All scores are whole numbers, so a ranking doesn't depend on how the
documents are spread over segments and tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclekit.llm.words import ALPHANUMERIC_LOWER, hash_words, text_buffers, word_chunks
from cyclekit.sources.sinks import write_new_table

QUERY_BYTES = 8 << 20  # text of queries that are searched for together
SHORT = 16  # a list is short if at most one document in so many has its word
_SEGMENT = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()),
                      ("terms", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])
_SEGMENT_SQL = ("n_docs long, n_terms long, doc_ids array<long>, lengths binary, terms binary, sizes binary, docs binary, counts binary")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One segment per run of texts; documents without words are left out."""
    for batch in batches:
        for row, end, _, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            lengths = np.diff(words.offsets)
            some = np.flatnonzero(lengths)
            if not len(some):
                continue
            lengths = lengths[some]
            terms, which = np.unique(words.hashes, return_inverse=True)
            # ascending by word, then by document
            keys, counts = np.unique(which * len(some) + np.repeat(np.arange(len(some)), lengths), return_counts=True)
            term, doc = np.divmod(keys, len(some))
            ids = batch.column("doc_id").slice(row, end - row).take(pa.array(some)).to_pylist()
            values = [len(some), int(lengths.sum()), ids, lengths.astype("<u4").tobytes(), terms.astype("<u8").tobytes(),
                      np.bincount(term).astype("<u4").tobytes(), doc.astype("<u4").tobytes(), counts.astype("<u4").tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _SEGMENT, strict=True)], schema=_SEGMENT)


def _count_documents(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    """In how many documents each wanted term occurs."""
    total = np.zeros(len(wanted.value), dtype=np.int64)
    for batch in batches:
        for terms, sizes in zip(batch.column("terms"), batch.column("sizes"), strict=True):
            at, known = _find(np.frombuffer(terms.as_buffer(), "<u8"), wanted.value)
            total[known] += np.frombuffer(sizes.as_buffer(), "<u4")[at[known]]
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return at, terms[at] == wanted


@dataclass
class Queries:
    """Queries as terms (places in ``vocabulary``) with their weights, times how often the query has them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    n_docs: int
    n_terms: int


class Segment:
    """A segment's lists for the terms of some queries."""

    def __init__(self, row: dict, queries: Queries):
        self.lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        ends = np.cumsum(np.frombuffer(row["sizes"], "<u4"), dtype=np.int64)
        at, known = _find(np.frombuffer(row["terms"], "<u8"), queries.vocabulary)
        self.ends = np.where(known, ends[at], 0)
        self.starts = np.where(known, np.concatenate(([0], ends[:-1]))[at], 0)
        self.docs, self.counts = np.frombuffer(row["docs"], "<u4"), np.frombuffer(row["counts"], "<u4")
        # long documents need more occurrences for the same score
        self.damping = 8 * (25 + 75 * self.lengths * queries.n_docs // queries.n_terms)
        self.least = int(self.damping.min())

    def scores(self, term: int, weight: int, places: np.ndarray | None = None) -> np.ndarray:
        """What a term adds to the documents of its list, or to those at some places in it."""
        own = slice(self.starts[term], self.ends[term])
        docs, counts = self.docs[own], self.counts[own]
        if places is not None:
            docs, counts = docs[places], counts[places]
        counts = counts.astype(np.int64)
        return weight * (1_000_000_000 * counts // (1000 * counts + self.damping[docs]))

    def most(self, term: int, weight: int) -> int:
        """A term never adds more than this: its highest count in the shortest document."""
        count = int(self.counts[self.starts[term]:self.ends[term]].max())
        return weight * (1_000_000_000 * count // (1000 * count + self.least))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that may be among the best ``k`` and score at least ``least``."""
        sizes = self.ends[terms] - self.starts[terms]
        is_short = sizes * SHORT <= len(self.lengths)
        total = np.zeros(len(self.lengths), dtype=np.int64)
        for term, weight in zip(terms[is_short & (sizes > 0)], weights[is_short & (sizes > 0)], strict=True):
            total[self.docs[self.starts[term]:self.ends[term]]] += self.scores(term, weight)
        if len(total) > k:
            least = max(least, int(np.partition(total, -k)[-k]))
        # the summed short lists are one more list beside the long ones, bounded by their highest sum
        lists = sorted(((self.most(t, w), t, w) for t, w in zip(terms[~is_short], weights[~is_short], strict=True)), key=lambda x: -x[0])
        rest = sum(bound for bound, _, _ in lists)
        docs = np.flatnonzero(total) if rest < least else None
        for bound, term, weight in lists:
            rest -= bound
            own = self.docs[self.starts[term]:self.ends[term]]
            if docs is None:  # documents that only the lists from here on have can still be among the best
                total[own] += self.scores(term, weight)
                if len(total) > k:
                    least = max(least, int(np.partition(total, -k)[-k]))
                if rest < least:
                    docs = np.flatnonzero(total + rest >= least)
            else:
                docs = docs[total[docs] + bound + rest >= least]
                if not len(docs):
                    break
                at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
                hit = own[at] == docs
                total[docs[hit]] += self.scores(term, weight, at[hit])
        docs = np.flatnonzero(total) if docs is None else docs
        docs = docs[total[docs] >= max(least, 1)]
        return docs, total[docs]


def _search(batches: Iterator[pa.RecordBatch], queries, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of all of a task's segments for each query."""
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64))] * len(queries.value.terms)
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_buffer() for name in ("lengths", "terms", "sizes", "docs", "counts")}
            segment, listed = Segment(row, queries.value), batch.column("doc_ids")[i].values
            ids, no_id = listed.fill_null(0).to_numpy(), listed.is_null().to_numpy(zero_copy_only=False)
            for q, (terms, weights) in enumerate(zip(queries.value.terms, queries.value.weights, strict=True)):
                held = found[q]
                docs, scores = segment.best(terms, weights, k, int(held[2][-1]) if len(held[2]) == k else 1)
                if len(docs):
                    all_ids, all_none, all_scores = (np.concatenate(x) for x in zip(held, (ids[docs], no_id[docs], scores), strict=True))
                    order = np.lexsort((all_ids, all_none, -all_scores))[:k]
                    found[q] = all_ids[order], all_none[order], all_scores[order]
    for q, (ids, no_id, scores) in enumerate(found):
        if len(ids):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids, mask=no_id), pa.array(scores)],
                                             names=["query", "doc_id", "score"])


class SearchIndex:
    """Posting lists of a corpus, as a written table of segments."""

    def __init__(self, segments: DataFrame):
        self.segments = segments
        size = segments.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
        self.n_docs, self.n_terms = size["docs"] or 0, size["terms"] or 0

    @classmethod
    def build(cls, docs: DataFrame) -> SearchIndex:
        """Index ``docs`` (doc_id, text); a null text has no words, repeated rows are documents of their own."""
        segments = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index, _SEGMENT_SQL)
        return cls(write_new_table(docs.sparkSession, segments, "search_index"))

    def _weighted(self, texts: list[str | None]) -> Queries:
        """The queries with their terms' weights: the fewer documents have a term, the more it counts."""
        data, bounds = text_buffers(pa.array(texts, pa.string()))
        words = hash_words(data, bounds, ALPHANUMERIC_LOWER)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        wanted = self.segments.sparkSession.sparkContext.broadcast(vocabulary)
        counted = (self.segments.select("terms", "sizes").mapInArrow(partial(_count_documents, wanted=wanted), "term long, n long")
                   .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        weights[counted.column("term").to_numpy()] = [
            math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1))) for n in counted.column("n").to_pylist()]
        terms, factors = [], []
        for own in (codes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)):
            own, repeats = np.unique(own, return_counts=True)
            terms.append(own[weights[own] > 0])
            factors.append((weights[own] * repeats)[weights[own] > 0])
        return Queries(vocabulary, terms, factors, self.n_docs, self.n_terms)

    def _search_some(self, items: list[tuple], kind: str, k: int) -> DataFrame:
        spark = self.segments.sparkSession
        queries = spark.sparkContext.broadcast(self._weighted([text for _, text in items]))
        best = self.segments.drop("n_docs", "n_terms").mapInArrow(partial(_search, queries=queries, k=k), "query long, doc_id long, score long")
        order = (F.desc("score"), F.asc_nulls_last("doc_id"))
        # every task sends its best; sift them in parts first, so that no task sorts those of all others
        best = best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        for key in (["query", "part"], ["query"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"query long, item_id {kind}")
        return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")

    def search(self, items: DataFrame, k: int = 10) -> DataFrame:
        """The ``k`` best documents with a score above 0 for each of ``items`` (item_id, text).

        Equal scores rank by ascending id, documents without an id last.  Equal
        rows of ``items`` count once; rows that share an id but not the text are
        ranked each.  An item without words finds nothing.
        """
        items = items.select("item_id", "text").distinct()
        parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
        kind, part, found = dict(items.dtypes)["item_id"], F.pmod(F.xxhash64("text"), F.lit(parts)), []
        for i in range(parts):
            some = self._search_some([tuple(row) for row in items.where(part == i).collect()], kind, k)
            found.append(some if parts == 1 else write_new_table(items.sparkSession, some, "search_results"))
        return reduce(DataFrame.unionAll, found)


def benchmark_neighbours(spark, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to judge what the corpus knows about it."""
    index = SearchIndex.build(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return index.search(spark.read.parquet(f"{base_dir}/benchmark.parquet"))
