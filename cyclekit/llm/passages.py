"""Remove long passages that already occur in an earlier document.

A window is a run of 50 consecutive words.  Windows are spread over buckets
by their minimiser, the smallest hash of the shorter runs inside them.
Neighbouring windows mostly share it, so they travel as one packed string.
In its bucket the strings' windows are sorted, and equal windows learn the
smallest document id they occur in.

A minimiser seen in one document only cannot belong to a repeated window, so
only strings whose minimiser two documents share are packed at all, and equal
strings are merged before they travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.llm.words import SPACED, Words, mix, whole_groups, windows, word_chunks
from cyclekit.sources.sinks import write_new_table

INNER_WORDS = 16  # length of the runs whose smallest hash is a window's minimiser
LAST = (1 << 63) - 1  # the place of documents without an id


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:len(low) - size], low[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - size:width - size + n])


def super_windows(words: Words, width: int, inner: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: (text, first word, number of windows, minimiser) as arrays."""
    lengths = np.diff(words.offsets)
    none = np.zeros(0, dtype=np.int64)
    if len(words.hashes) < width or not (lengths >= width).any():
        return none, none, none, none
    low = _running_minimum(windows(words.hashes, inner), width - inner + 1)
    text = np.repeat(np.arange(len(lengths)), lengths)[:len(low)]
    whole = np.arange(len(low)) + width <= words.offsets[text + 1]
    at = np.flatnonzero(whole)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (low[at[1:]] != low[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    first = at[first]
    return text[first], first, count, low[first].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch], width: int, inner: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
        for row, _, _, words in word_chunks(batch.column("text"), SPACED):
            text, _, _, minimiser = super_windows(words, width, inner)
            yield pa.RecordBatch.from_arrays([pa.array(minimiser), pa.array(ids[row + text]), pa.array(keys[row + text])],
                                             names=["minimiser", "id", "text_key"])


def _digest(data: np.ndarray, words: Words, text: int, removed: np.ndarray | None = None) -> str:
    """SHA-256 of a text's words that stay, joined by one space."""
    a, b = words.offsets[text], words.offsets[text + 1]
    if a == b:
        return hashlib.sha256(b"").hexdigest()
    pieces = data[words.starts[a]:words.ends[b - 1]].tobytes().split()
    if removed is not None:
        pieces = [x for x, gone in zip(pieces, removed.tolist(), strict=True) if not gone]
    return hashlib.sha256(b" ".join(pieces)).hexdigest()


_RUN = {"minimiser": pa.int64(), "string_id": pa.int64(), "first": pa.int32(), "start": pa.int32(), "size": pa.int32()}
_MARKED = ("id long, no_id boolean, n_words long, kept_sha256 string, text binary, "
           "runs array<struct<minimiser:long,string_id:long,first:int,start:int,size:int>>")


def _mark(batches: Iterator[pa.RecordBatch], width: int, inner: int) -> Iterator[pa.RecordBatch]:
    """Texts with shared minimisers keep their text and where its strings lie; the others are finished here."""
    for batch in batches:
        shared = batch.column("shared")
        for row, end, data, words in word_chunks(batch.column("text"), SPACED):
            text, first, count, minimiser = super_windows(words, width, inner)
            spans = np.searchsorted(text, np.arange(end - row + 1))
            digests, texts, found, sizes = [], [], [], []
            for i in range(end - row):
                known = shared[row + i]
                k = np.zeros(0, dtype=np.int64)
                if known.is_valid:
                    own = slice(spans[i], spans[i + 1])
                    k = np.flatnonzero(np.isin(minimiser[own], known.values.to_numpy(zero_copy_only=False))) + spans[i]
                sizes.append(len(k))
                if not len(k):
                    digests.append(_digest(data, words, i))
                    texts.append(None)
                    continue
                a, b = words.offsets[i], words.offsets[i + 1]
                base = words.starts[a]
                sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(windows(words.hashes[a:b], width))))
                at = first[k] - a
                string_id = mix(sums[at + count[k]] - sums[at] + count[k].astype(np.uint64)).view(np.int64)
                start = words.starts[first[k]] - base
                found.append((minimiser[k], string_id, at, start, words.ends[first[k] + count[k] + width - 2] - base - start))
                digests.append(None)
                texts.append(data[base:words.ends[b - 1]].tobytes())
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(_RUN)
            runs = pa.StructArray.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, _RUN.values(), strict=True)],
                                              names=list(_RUN))
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, end - row) for c in ("id", "no_id")),
                 pa.array(np.diff(words.offsets)), pa.array(digests, pa.string()),
                 pa.array(texts, pa.binary()), pa.ListArray.from_arrays(offsets, runs)],
                names=["id", "no_id", "n_words", "kept_sha256", "text", "runs"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed strings of marked texts; equal ones of a batch travel once, with their smallest id."""
    for batch in batches:
        found: dict[tuple[int, int], list] = {}
        for owner, text, runs in zip(*(batch.column(c) for c in ("id", "text", "runs")), strict=True):
            owner, text, runs = owner.as_py(), text.as_py(), runs.values
            for key_a, key_b, start, size in zip(*(runs.field(c).to_pylist() for c in ("minimiser", "string_id", "start", "size")),
                                                 strict=True):
                held = found.get((key_a, key_b))
                if held is None:
                    found[key_a, key_b] = [owner, text[start:start + size]]
                elif owner < held[0]:
                    held[0] = owner
        if found:
            keys, values = zip(*found, strict=True), zip(*found.values(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip([*keys, *values], (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                names=["minimiser", "string_id", "owner", "packed"])


def _string_windows(packed: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row of each window, hash of each window) for packed strings, a few MB at a time."""
    for row, _, _, words in word_chunks(packed.cast(pa.string()), SPACED):
        lengths = np.diff(words.offsets)
        hashes = windows(words.hashes, width)
        text = np.repeat(np.arange(len(lengths)), lengths)[:len(hashes)]
        whole = np.arange(len(hashes)) + width <= words.offsets[text + 1]
        yield row, text[whole], hashes[whole]


def _first_owners(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For strings sorted by minimiser and id: the smallest document id of each of their windows."""
    for table in whole_groups(batches, "minimiser"):
        parts = [(text + row, hashes) for row, text, hashes in _string_windows(table.column("packed").combine_chunks(), width)]
        text, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, strings = table.column("minimiser").to_numpy(), table.column("string_id").to_numpy()
        minimiser, owner = keys[text], table.column("owner").to_numpy()[text]
        order = np.lexsort((hashes, minimiser))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (minimiser[order[1:]] != minimiser[order[:-1]])
        starts = np.flatnonzero(new)
        smallest = np.empty_like(owner)
        smallest[order] = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(np.append(starts, len(order))))
        offsets = pa.array(np.searchsorted(text, np.arange(table.num_rows + 1)).astype(np.int32))
        once = np.ones(table.num_rows, dtype=bool)  # copies of a string from different tasks
        once[1:] = (keys[1:] != keys[:-1]) | (strings[1:] != strings[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(strings), pa.ListArray.from_arrays(offsets, pa.array(smallest))],
            names=["minimiser", "string_id", "owners"]).filter(pa.array(once))


def _windows_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text, hashes in _string_windows(batch.column("packed"), width):
            place = np.arange(len(text)) - np.searchsorted(text, text)
            rows = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in ("minimiser", "string_id", "owner")),
                 pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64))],
                names=["minimiser", "string_id", "owner", "place", "window"])


def _window_owners(marked: DataFrame, width: int, bucket_strings: int) -> DataFrame:
    """(minimiser, string_id, owners): the smallest document id of each window of each string.

    A bucket of more than ``bucket_strings`` different strings is not
    gathered; its windows are grouped one by one instead.
    """
    strings = marked.select("id", "text", "runs").mapInArrow(
        _pack, "minimiser long, string_id long, owner long, packed binary")
    crowded = (marked.select(F.explode("runs").alias("run")).select("run.minimiser", "run.string_id").distinct()
               .groupBy("minimiser").count().where(F.col("count") > bucket_strings).select("minimiser"))
    crowded = write_new_table(marked.sparkSession, crowded, "crowded_buckets")
    split = crowded.limit(1).count() > 0
    usual = strings.join(crowded, "minimiser", "left_anti") if split else strings
    owners = (usual.repartition("minimiser").sortWithinPartitions("minimiser", "string_id")
              .mapInArrow(partial(_first_owners, width=width), "minimiser long, string_id long, owners array<long>"))
    if not split:
        return owners
    single = (strings.join(crowded, "minimiser", "left_semi")
              .mapInArrow(partial(_windows_of, width=width),
                          "minimiser long, string_id long, owner long, place int, window long"))
    smallest = single.groupBy("minimiser", "window").agg(F.min("owner").alias("first_owner"))
    rest = (single.select("minimiser", "string_id", "place", "window").distinct().join(smallest, ["minimiser", "window"])
            .groupBy("minimiser", "string_id").agg(F.sort_array(F.collect_list(F.struct("place", "first_owner"))).alias("x"))
            .select("minimiser", "string_id", F.col("x.first_owner").alias("owners")))
    return owners.union(rest)


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Mark the windows owned by an earlier document and drop their words."""
    for batch in batches:
        ids, repeats = batch.column("id").to_pylist(), batch.column("repeats")
        for row, end, data, words in word_chunks(batch.column("text"), SPACED):
            n_removed, digests = [], []
            for i in range(end - row):
                n = int(words.offsets[i + 1] - words.offsets[i])
                edges = np.zeros(n + 1, dtype=np.int64)
                for run in repeats[row + i].as_py() or ():
                    at = run["first"] + np.flatnonzero(np.array(run["owners"]) < ids[row + i])
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + width, -1)
                removed = np.cumsum(edges[:n]) > 0
                n_removed.append(int(removed.sum()))
                digests.append(_digest(data, words, i, removed))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, end - row) for c in ("id", "no_id", "n_words")),
                 pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())],
                names=["id", "no_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame, width: int = 50, inner: int = INNER_WORDS,
                   bucket_strings: int = 50_000) -> DataFrame:
    """Per document (doc_id, text): its words, how many of them are removed, and a digest of the rest.

    A word goes if a window around it also occurs in a document with a
    smaller id.  A document without an id counts as if it had the largest
    possible one.  Rows of equal id keep what they share with each other.
    Null texts have no words.
    """
    spark = docs.sparkSession
    inner = min(inner, width)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
                       F.col("doc_id").isNull().alias("no_id"), F.xxhash64("text").alias("text_key"), "text")
    seen = docs.mapInArrow(partial(_minimisers, width=width, inner=inner), "minimiser long, id long, text_key long")
    seen = write_new_table(spark, seen, "minimisers")
    common = (seen.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a != b").select("minimiser"))
    shared = seen.join(common, "minimiser").groupBy("id", "text_key").agg(F.collect_set("minimiser").alias("shared"))
    marked = write_new_table(
        spark, docs.join(shared, ["id", "text_key"], "left").mapInArrow(partial(_mark, width=width, inner=inner), _MARKED)
        .withColumn("row", F.monotonically_increasing_id()), "marked_texts")
    done = marked.where("text is null").select("id", "no_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
    marked = marked.where("text is not null")
    runs = marked.select("row", "id", F.explode("runs").alias("run")).select(
        "row", "id", "run.minimiser", "run.string_id", "run.first")
    repeats = (runs.join(_window_owners(marked, width, bucket_strings), ["minimiser", "string_id"])
               .where(F.array_min("owners") < F.col("id"))
               .groupBy("row").agg(F.collect_list(F.struct("first", "owners")).alias("repeats")))
    cut = (marked.select("row", "id", "no_id", "n_words", F.col("text").cast("string").alias("text")).join(repeats, "row", "left")
           .select("id", "no_id", "n_words", "text", "repeats")
           .mapInArrow(partial(_cut, width=width), "id long, no_id boolean, n_words long, n_removed long, kept_sha256 string"))
    return done.union(cut).select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"),
                                  "n_words", "n_removed", "kept_sha256")


def repeated_passages(spark, base_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 words seen in earlier ones are removed."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
