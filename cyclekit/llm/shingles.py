"""Jaccard join of documents on five-word shingles.

Texts with the same shingles form one class, so copies are compared once.
Classes meet in tiles: those that agree on a band of minimum hashes and
whose sizes allow the similarity.  A tile compares hashed bitmaps first;
the number of differing bits bounds the overlap from above, and only pairs
that can still be similar have their sorted shingle arrays intersected.

Links matter for connecting documents, so each class is first compared with
the partner it shares most bands with, then with one partner per band.  Only
bands whose members are not all connected by then are compared pair by pair.

Two texts of similarity s meet in no band with probability
(1 - s**ROWS)**BANDS: less than one in 10**9 at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.llm.words import SPACED_LOWER, mix, whole_groups, windows, word_chunks
from cyclekit.operators.graph import connected_components
from cyclekit.sources.sinks import write_new_table

BANDS, ROWS = 40, 4
BITMAP_WORDS = 8  # 512 bits
TILE = ("key", "size_class", "tile_a", "tile_b")
TILE_ROWS = 4096  # members of one band and size class compared in one task

_RANDOM = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_RANDOM[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_RANDOM[1::2] >> np.uint64(32)).astype(np.uint32)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    return np.unique(windows(words, min(width, len(words)))) if len(words) else words


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    best = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        part = low[at:at + 1024] * _FACTORS[:, None]
        part += _SHIFTS[:, None]
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(best, part.min(axis=1), out=best)
    return best


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    rows = _minima(shingles).astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bit h is set if an odd number of shingles hash to it, so differing bits need differing shingles."""
    odd = np.bincount((shingles & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One 64-bit value for a set of shingles."""
    folded = np.bitwise_xor.reduce(mix(shingles), keepdims=True) + shingles.sum(keepdims=True)
    return int(mix(folded + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, bitmaps, keys = [], [], [], []
        for _, _, _, words in word_chunks(batch.column("text"), SPACED_LOWER):
            for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                shingles = shingle_set(words.hashes[a:b], width)
                sizes.append(len(shingles))
                if len(shingles):
                    nodes.append(_node(shingles))
                    bitmaps.append(_bitmap(shingles))
                    keys.append(_band_keys(shingles))
                else:
                    nodes.append(None)
                    bitmaps.append(None)
                    keys.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(bitmaps, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "node", "n", "bitmap", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sets = [], []
        for _, _, _, words in word_chunks(batch.column("text"), SPACED_LOWER):
            for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                shingles = shingle_set(words.hashes[a:b], width)
                nodes.append(_node(shingles))
                sets.append(shingles.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())],
                                         names=["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            both = np.concatenate((np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)))
            both.sort(kind="stable")  # merges the two sorted runs
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _tile_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile in different components whose bit counts allow the similarity.

    Rows come sorted by tile; row i meets row i + step of its tile for every step.
    """
    for table in whole_groups(batches, *TILE):
        tile = np.zeros(table.num_rows, dtype=np.int64)
        for key in TILE:
            values = table.column(key).to_numpy()
            tile[1:] += values[1:] != values[:-1]
        tile = np.cumsum(tile > 0)
        node, n, part, home = (table.column(c).to_numpy() for c in ("node", "n", "component", "home"))
        bits = table.column("bitmap").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
        at, step = np.arange(table.num_rows), 0
        while True:
            step += 1
            at = at[at + step < len(tile)]
            at = at[tile[at] == tile[at + step]]
            if not len(at):
                break
            to = at + step
            small, large = np.minimum(n[at], n[to]), np.maximum(n[at], n[to])
            use = (part[at] != part[to]) & (home[at] | home[to]) & (100 * small >= percent * large)
            a, b = at[use], to[use]
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
            total = n[a] + n[b]
            fits = 100 * (total - differ) >= percent * (total + differ)
            if fits.any():
                a, b = node[a[fits]], node[b[fits]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


class ShingleJoin:
    """The similarity join of one table of documents (doc_id, text)."""

    def __init__(self, docs: DataFrame, percent: int = 80, width: int = 5):
        self.spark, self.percent, self.width = docs.sparkSession, percent, width
        self.docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        kind = dict(docs.dtypes)["doc_id"]
        self.signatures = self._write(self.docs.mapInArrow(
            partial(_signatures, width=width),
            f"doc_id {kind}, text_key long, node long, n long, bitmap array<long>, keys array<long>"), "signatures")
        self.classes = self.signatures.where("n > 0").dropDuplicates(["node"])

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return write_new_table(self.spark, df, f"shingle_{name}")

    def _members(self) -> DataFrame:
        """(key, node, pivot) for every band key that several classes share."""
        keyed = self.classes.select(F.explode("keys").alias("key"), "node")
        shared = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        return self._write(keyed.join(shared.where("pivot != last").drop("last"), "key"), "members")

    def _shingle_sets(self, members: DataFrame) -> DataFrame:
        """The sorted shingles of every class that shares a band."""
        wanted = (self.signatures.join(members.select("node").distinct(), "node").groupBy("node")
                  .agg(F.min(F.struct("doc_id", "text_key")).alias("one")).select("one.*"))
        same = self.docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (self.docs["text_key"] == wanted["text_key"])
        return self._write(self.docs.join(wanted, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("text")
                           .mapInArrow(partial(_sets, width=self.width), "node long, shingles binary"), "sets")

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs (a, b) that reach the similarity: bit counts first, then the exact intersection."""
        light = self.classes.select("node", "n", "bitmap")
        a = light.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("bitmap").alias("bits_a"))
        b = light.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("bitmap").alias("bits_b"))
        differ = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP_WORDS)),
                     F.lit(0))
        total = F.col("n_a") + F.col("n_b")
        possible = (pairs.join(a, "a").join(b, "b")
                    .where(100 * (total - differ) >= self.percent * (total + differ)).select("a", "b"))
        return self._write(
            possible.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b")
            .mapInArrow(partial(_similar, percent=self.percent), "a long, b long"), "links")

    def _open(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """(key, node, component) of the bands whose members are not all connected."""
        placed = (members.select("key", "node").join(components.withColumnRenamed("id", "node"), "node", "left")
                  .select("key", "node", F.coalesce("component_id", "node").alias("component")))
        open_keys = (placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                     .where("x != y").select("key"))
        return self._write(placed.join(open_keys, "key"), "open")

    def _partner_pairs(self, open_: DataFrame) -> DataFrame:
        """Each class with one partner per band, drawn by a hash, unless they are connected."""
        drawn = open_.groupBy("key").agg(
            F.min(F.struct(F.xxhash64("node", "key"), "node", "component")).alias("partner"))
        return (open_.join(drawn, "key").where(F.col("component") != F.col("partner.component"))
                .select(F.least("node", "partner.node").alias("a"), F.greatest("node", "partner.node").alias("b")).distinct())

    def _tile_pairs(self, open_: DataFrame) -> DataFrame:
        """Possible pairs across components in bands that hold more than one, tile by tile."""
        # sizes of similar sets lie in the same size class or in neighbouring ones
        size_class = F.floor(F.log("n") / float(np.log(100 / self.percent)) + 1e-9)
        rows = open_.join(self.classes.select("node", "n", "bitmap", size_class.alias("size_class")), "node")
        both = rows.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("home")).withColumn(
            "size_class", F.col("size_class") + F.when(F.col("home"), 0).otherwise(1))
        slices = (both.groupBy("key", "size_class")
                  .agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("slices"), F.max("home").alias("any"),
                       F.count("*").alias("rows")).where("any and rows > 1").drop("any", "rows"))
        own = F.pmod(F.xxhash64("node"), "slices").cast("int")
        tiled = (both.join(slices, ["key", "size_class"])
                 .withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                 .withColumn("tile_a", F.least("own", "with")).withColumn("tile_b", F.greatest("own", "with")))
        return (tiled.select(*TILE, "node", "n", "bitmap", "component", "home")
                .repartition(*TILE).sortWithinPartitions(*TILE)
                .mapInArrow(partial(_tile_pairs, percent=self.percent), "a long, b long").distinct())

    def _joined(self, components: DataFrame, links: DataFrame) -> DataFrame:
        """Components after more links: only one link between two components counts."""
        known = components.select("id", F.col("component_id").alias("old"))
        for end in ("a", "b"):
            links = (links.join(known.withColumnRenamed("id", end), end, "left")
                     .withColumn(end, F.coalesce("old", end)).drop("old"))
        merged = connected_components(links.distinct(), "a", "b").withColumnsRenamed({"id": "old", "component_id": "new"})
        moved = known.join(merged, "old", "full_outer").select(
            F.coalesce("id", "old").alias("id"), F.coalesce("new", "old").alias("component_id"))
        return self._write(moved.union(merged.select("old", "new")).distinct(), "components")

    def _groups(self) -> DataFrame:
        """(class, kept) per class of texts; ``kept`` is the row of its group with the smallest id."""
        members = self._members()
        sets = self._shingle_sets(members)
        best = (members.where("node != pivot").groupBy("node", "pivot").count()
                .groupBy("node").agg(F.max(F.struct("count", "pivot")).alias("best")))
        links = self._verified(best.select(F.col("best.pivot").alias("a"), F.col("node").alias("b")), sets)
        components = connected_components(links, "a", "b")
        for pairs in (self._partner_pairs, self._tile_pairs):
            components = self._joined(components, self._verified(pairs(self._open(members, components)), sets))
        row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
        first = self.signatures.where("n > 0").groupBy("node").agg(F.min(row).alias("first"))
        placed = first.join(components.withColumnRenamed("id", "node"), "node", "left").select(
            F.col("node").alias("class"), "first", F.coalesce("component_id", "node").alias("component"))
        smallest = placed.groupBy("component").agg(F.min("first").alias("kept"))
        return placed.join(smallest, "component").select("class", "kept")

    def components(self) -> DataFrame:
        """(doc_id, n_shingles, component_id) per row of the documents.

        A document without words has no shingles and links with nothing; its
        component is its own id.
        """
        return (self.signatures.join(self._groups(), F.col("node") == F.col("class"), "left")
                .select("doc_id", F.col("n").alias("n_shingles"),
                        F.coalesce("kept.doc_id", "doc_id").alias("component_id")))

    def kept_rows(self) -> DataFrame:
        """(doc_id, text_key) of one document per group, that with the smallest id."""
        return self._groups().select("kept.doc_id", "kept.text_key").distinct()


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays.

    Repeated rows count as copies.  Documents without words all stay.
    """
    kept = ShingleJoin(docs, **options).kept_rows().withColumnsRenamed({"doc_id": "kept_id", "text_key": "kept_key"})
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"),
                         F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    single = packed.where("has_words").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return single.union(packed.where("not has_words")).select("row.*")


def shingle_links(spark, base_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and its group of near-duplicates."""
    return ShingleJoin(spark.read.parquet(f"{base_dir}/documents.parquet")).components()
