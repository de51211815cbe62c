"""Find and remove benchmark items in training text with a suffix automaton.

All test items go into one generalised suffix automaton over words.  Each
document's words are streamed through it while the longest matching length
is tracked; a run of ``window`` words of an item (or a whole shorter item)
is a hit.  Words outside the items' vocabulary reset the match, so only
stretches of known words are walked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.llm.words import ALPHANUMERIC_LOWER, Words, text_buffers, hash_words, word_chunks
from cyclekit.sources.sinks import write_new_table


class SuffixAutomaton:
    """Every run of consecutive words of every item, with the items it occurs in."""

    def __init__(self, items: list[tuple[int | None, list[int]]], window: int):
        """``items``: (id, words as small integers); items without words are left out."""
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min([window, *(len(words) for _, words in items if words)])
        ends: dict[int, set] = {}
        self.whole: dict[int, list] = {}  # state of each whole item shorter than a window
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                ends.setdefault(state, set()).add(item)
        for item, words in items:
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.whole.setdefault(state, []).append((len(words), item))
        # items of a state: those that end there or in any state whose suffix it is
        self.items: dict[int, set] = {}
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True)
        for state in order:
            held = ends.pop(state, set())
            parent = self.link[state]
            if self.length[state] >= window > self.length[parent]:
                self.items[state] = held
            elif self.length[parent] >= window:
                ends.setdefault(parent, set()).update(held)

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` to the run that ends in state ``last``; returns the new end state."""
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(word)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(link)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in nxt[at]:
            nxt[at][word] = new
            at = link[at]
        if at >= 0:
            to = nxt[at][word]
            link[new] = to if length[to] == length[at] + 1 else self._split(at, word, to)
        return new

    def _split(self, at: int, word: int, state: int) -> int:
        """Give the shorter runs of ``state`` (reached from ``at``) a state of their own."""
        new = len(self.link)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[at] + 1)
        self.link[state] = new
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, list]]:
        """(first word, end word, items) of every window or whole short item in ``words``."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            at = state
            while at > 0:
                for size, item in self.whole.get(at, ()):
                    if size <= matched:
                        yield i + 1 - size, i + 1, [item]
                if min(matched, self.length[at]) >= self.window > self.length[self.link[at]]:
                    yield i + 1 - self.window, i + 1, self.items[at]
                if not self.whole and self.length[at] < self.window:
                    break
                at = self.link[at]


class ItemIndex:
    """The automaton with the vocabulary that turns hashed words into its integers."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        data, bounds = text_buffers(pa.array([text for _, text in items], pa.string()))
        words = hash_words(data, bounds, ALPHANUMERIC_LOWER)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        runs = np.split(codes, words.offsets[1:-1]) if items else []
        self.automaton = SuffixAutomaton([(item, run.tolist()) for (item, _), run in zip(items, runs, strict=True)], window)

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> dict[int, tuple[np.ndarray, set]]:
        """By text: which of its words are hit (a mask) and the items found; texts without hits are left out."""
        found: dict[int, tuple[np.ndarray, set]] = {}
        if not len(self.vocabulary) or not len(hashes):
            return found
        codes = np.searchsorted(self.vocabulary, hashes)
        codes[codes == len(self.vocabulary)] = 0
        known = self.vocabulary[codes] == hashes
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        breaks = np.flatnonzero(np.diff(text, prepend=-1, append=-1) | np.diff(known, prepend=False, append=False))
        for first, end in zip(breaks[:-1], breaks[1:], strict=True) if len(breaks) else ():
            if not known[first] or end - first < self.automaton.shortest:
                continue
            i = int(text[first])
            base = int(first - offsets[i])
            for a, b, items in self.automaton.hits(codes[first:end].tolist()):
                mask, all_items = found.setdefault(i, (np.zeros(offsets[i + 1] - offsets[i], dtype=bool), set()))
                mask[base + a:base + b] = True
                all_items.update(items)
        return found


PART_BYTES = 4 << 20  # item text in one automaton, which takes about a hundred times as much memory


def item_parts(benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """The different items of ``benchmark`` (item_id, text) in parts of about ``part_bytes`` of text.

    Every task holds one part's automaton at a time.  An item is never split,
    so a longer one makes a larger part.
    """
    items = benchmark.select("item_id", "text").distinct()
    n = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [items.where(part == i) for i in range(n)]


def _shared_index(items: DataFrame, window: int):
    return items.sparkSession.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in items.collect()], window))


def _hits(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    """The texts that hold items of one part: where their hit words begin and end by turns, and the items."""
    for batch in batches:
        rows, edges, items = [], [], []
        for row, _, _, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            for i, (mask, found) in index.value.find(words.hashes, words.offsets).items():
                rows.append(row + i)
                edges.append(np.flatnonzero(np.diff(mask, prepend=False, append=False)))
                items.append([None if x is None else str(x) for x in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(rows, pa.int64())), pa.array(edges, pa.list_(pa.int32())),
             pa.array(items, pa.list_(pa.string()))], names=["row", "edges", "items"])


def _with_hits(docs: DataFrame, parts: list[DataFrame], window: int) -> DataFrame:
    """``docs`` with one more column at the end: what the items of all parts hit in each text.

    The documents are read once per part, and only hits are written.
    """
    spark = docs.sparkSession
    numbered = write_new_table(spark, docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                               "numbered_documents")
    found = []
    for items in parts:
        index = _shared_index(items, window)
        hits = numbered.select("row", "doc.text").mapInArrow(partial(_hits, index=index),
                                                             "row long, edges array<int>, items array<string>")
        found.append(write_new_table(spark, hits, "benchmark_hits"))
        index.unpersist()
    together = reduce(DataFrame.union, found).groupBy("row").agg(
        F.struct(F.collect_list("edges").alias("edges"), F.flatten(F.collect_list("items")).alias("items")).alias("hits"))
    new = "_".join(["hits", *docs.columns])  # longer than any name in use
    return numbered.join(together, "row", "left").select("doc.*", F.col("hits").alias(new))


def _found(batch: pa.RecordBatch, row: int, words: Words, index) -> dict[int, tuple[np.ndarray, set]]:
    """Hit words and items by text, from the index or, without one, from the batch's last column."""
    if index is not None:
        return index.value.find(words.hashes, words.offsets)
    found = {}
    for i, n in enumerate(np.diff(words.offsets).tolist()):
        if (hits := batch.column(batch.num_columns - 1)[row + i].as_py()) is not None:
            mask = np.zeros(n, dtype=bool)
            for edges in hits["edges"]:
                for a, b in zip(edges[::2], edges[1::2], strict=True):
                    mask[a:b] = True
            found[i] = mask, set(hits["items"])
    return found


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int) -> tuple[DataFrame, object]:
    """The documents and the index to search them with; several parts are searched before, so there is no index."""
    parts = item_parts(benchmark, part_bytes)
    return (docs, _shared_index(parts[0], window)) if len(parts) == 1 else (_with_hits(docs, parts, window), None)


def _overlap(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], []]
        for row, _, _, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            found = _found(batch, row, words, index)
            columns[0] += np.diff(words.offsets).tolist()
            for i in range(len(words.offsets) - 1):
                mask, items = found.get(i, (None, ()))
                columns[1].append(int(mask.sum()) if items else 0)
                names = sorted(str(x) for x in items if x is not None)
                columns[2].append(len(names))
                columns[3].append(hashlib.sha256(",".join(names).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),), strict=True))],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found.

    ``items_sha256`` digests the sorted item ids, comma-joined; items without
    an id count for hits only.  A null or empty text has no words and no hits.
    Every row is reported, repeated ones too.  A benchmark of any size is
    searched for, in parts of ``part_bytes``.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs, index = _searched(docs.select("doc_id", "text"), benchmark, window, part_bytes)
    return (docs
            .mapInArrow(partial(_overlap, index=index),
                        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string")
            .withColumn("contaminated", F.col("n_hit") > 0))


def _cut(batches: Iterator[pa.RecordBatch], index, max_share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keep = batch.column("text").to_pylist(), np.ones(len(batch), dtype=bool)
        for row, _, data, words in word_chunks(batch.column("text"), ALPHANUMERIC_LOWER):
            for i, (mask, _) in _found(batch, row, words, index).items():
                if mask.mean() > max_share:
                    keep[row + i] = False
                    continue
                span = slice(words.offsets[i], words.offsets[i + 1])
                starts, ends = words.starts[span], words.ends[span]
                text, at, parts = texts[row + i].encode(), 0, []
                base = int(text_buffers(batch.column("text"))[1][row + i])
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
                for a, b in zip(edges[::2], edges[1::2], strict=True):
                    parts.append(text[at:starts[a] - base])
                    at = int(ends[b - 1]) - base
                texts[row + i] = b"".join([*parts, text[at:]]).decode()
        out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.column("text").type))
        if index is None:
            out = out.select(list(range(out.num_columns - 1)))
        yield out.filter(pa.array(keep))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          max_share: float = 0.5, part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut benchmark windows out of the texts; documents of which they cover more than ``max_share`` go.

    All other columns stay, except that ``n_chars``, where present, follows
    the cut text.  Texts without a hit, null ones included, stay as they are.
    """
    searched, index = _searched(docs, benchmark, window, part_bytes)
    out = searched.mapInArrow(partial(_cut, index=index, max_share=max_share), docs.schema)
    if "n_chars" in docs.columns:
        kind = dict(docs.dtypes)["n_chars"]
        out = out.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), "n_chars"))
    return out


def benchmark_overlap(spark, base_dir: str) -> DataFrame:
    """How much of each document's text occurs in the benchmark's items."""
    return overlap_report(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/benchmark.parquet"))
