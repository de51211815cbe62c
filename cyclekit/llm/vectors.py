"""Near-duplicate vectors by a subspace pigeonhole join.

For unit vectors a cosine of at least c means a squared distance of at most
2 - 2c.  A random rotation spreads that distance over all coordinates, which
are split into blocks; if every block had more than its share, the sum would
be too large, so similar vectors are close in at least one block.  Each block
is range-joined on a grid over its first coordinates, and what it finds is
verified on the original vectors in double precision.

Equal vectors are compared once, as one class.  A tile returns counts and the
edges that connect its vectors, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclekit.operators.graph import connected_components
from cyclekit.sources.sinks import write_new_table

BLOCKS = 4
TILE_ROWS = 1024
PLACE = ["label", "dim", "block", "x", "y"]  # what names a cell
# a grid cell and the neighbours that its vectors visit, so that each pair of near cells meets once
VISITS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
SLACK = 1e-9  # for rounding in the rotated coordinates


@lru_cache(maxsize=4)
def _rotation(dim: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


def _blocks(dim: int) -> list[slice]:
    edges = np.linspace(0, dim, min(BLOCKS, dim) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; null for those that link with nothing."""
    for batch in batches:
        out = []
        for vector, label in zip(batch.column("embedding"), batch.column("label"), strict=True):
            values = None
            if vector.is_valid and label.is_valid and vector.values.null_count == 0:
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if not np.isfinite(values).all() or not values.any():
                    values = None
            out.append(None if values is None else (values + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())],
                                         names=["vec_id", "label", "vector"])


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector once per block and visited grid cell."""
    for batch in batches:
        rows, blocks, xs, ys, home = [], [], [], [], []
        dims = np.array([len(v.as_buffer()) // 8 for v in batch.column("vector")], dtype=np.int64)
        for dim in np.unique(dims):
            at = np.flatnonzero(dims == dim)
            vectors = np.frombuffer(b"".join(batch.column("vector").take(pa.array(at)).to_pylist())).reshape(-1, dim)
            turned = _units(vectors) @ _rotation(int(dim))
            for block, part in enumerate(_blocks(int(dim))):
                width = np.sqrt(reach * (part.stop - part.start) / dim) + SLACK
                cell = np.floor(turned[:, part][:, :2] / width).astype(np.int64)
                for dx, dy in VISITS if cell.shape[1] > 1 else ((0, 0), (1, 0)):
                    rows.append(at)
                    blocks.append(np.full(len(at), block, dtype=np.int32))
                    xs.append(cell[:, 0] + dx)
                    ys.append(cell[:, 1] + dy if cell.shape[1] > 1 else cell[:, 0] * 0)
                    home.append(np.full(len(at), (dx, dy) == (0, 0)))
        if rows:
            taken = batch.select(["node", "copies", "label", "vector"]).take(pa.array(np.concatenate(rows)))
            names = ["block", "x", "y", "home"]
            more = [pa.array(np.concatenate(c)) for c in (blocks, xs, ys, home)]
            dim = pa.array(dims[np.concatenate(rows)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*taken.columns, dim, *more], names=[*taken.schema.names, "dim", *names])


def _tile(rows: pd.DataFrame, cosine: float, reach: float) -> pd.DataFrame:
    """Links found first in this block and cell: per vector its number of links and an edge that connects it.

    Vectors at home in the cell are compared with any of its vectors, two at home only once.
    """
    dim, block = int(rows["dim"].iloc[0]), int(rows["block"].iloc[0])
    sides = [rows[rows["first"]], rows[~rows["first"]]]
    if sides[0].empty or sides[1].empty:
        return pd.DataFrame({"node": [], "n_links": [], "other": []}, dtype="int64")
    one, two = (_units(np.frombuffer(b"".join(side["vector"])).reshape(-1, dim)) for side in sides)
    nodes, copies = ([side[c].to_numpy() for side in sides] for c in ("node", "copies"))
    linked = one @ two.T >= cosine
    linked &= ~sides[1]["home"].to_numpy() | (nodes[0][:, None] < nodes[1])
    a, b = np.nonzero(linked)
    one, two = one @ _rotation(dim), two @ _rotation(dim)
    for earlier, part in enumerate(_blocks(dim)[:block + 1]):
        near = ((one[a, part] - two[b, part]) ** 2).sum(axis=1) <= reach * (part.stop - part.start) / dim + SLACK
        keep = near if earlier == block else ~near
        a, b = a[keep], b[keep]
    linked[:] = False
    linked[a, b] = True
    n_links = [linked @ copies[1], copies[0] @ linked]
    roots = [np.full(len(side), -1) for side in nodes]
    for start in np.flatnonzero(n_links[0]):
        if roots[0][start] < 0:
            roots[0][start], edge = nodes[0][start], np.array([start])
            while len(edge):
                reached = np.flatnonzero(linked[edge].any(axis=0) & (roots[1] < 0))
                roots[1][reached] = nodes[0][start]
                edge = np.flatnonzero(linked[:, reached].any(axis=1) & (roots[0] < 0))
                roots[0][edge] = nodes[0][start]
    node, n, root = map(np.concatenate, (nodes, n_links, roots))
    return pd.DataFrame({"node": node, "n_links": n.astype("int64"), "other": root})[root >= 0]


def _tiles(cells: DataFrame) -> DataFrame:
    """The vectors of each cell dealt into tiles of bounded size, in which every pair with one at home meets.

    A crowded cell's home vectors are cut into slices, and so are all its
    vectors, which they are compared with; a slice of each kind makes a tile.
    """
    slices = (cells.groupBy(*PLACE).agg(F.ceil(F.count_if("home") / TILE_ROWS).cast("int").alias("homes"),
                                        F.ceil(F.count("*") / (2 * TILE_ROWS)).cast("int").alias("slices")).where("homes > 0"))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    return (cells.join(slices, PLACE).withColumn("firsts", F.when(F.col("home"), F.col("slices")).otherwise(0))
            .withColumn("n", F.explode(F.sequence(F.lit(0), F.col("firsts") + F.col("homes") - 1)))
            .withColumn("first", F.col("n") < F.col("firsts"))
            .withColumn("tile_a", F.when(F.col("first"), own("homes")).otherwise(F.col("n") - F.col("firsts")))
            .withColumn("tile_b", F.when(F.col("first"), F.col("n")).otherwise(own("slices")))
            .drop("homes", "slices", "firsts", "n"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per vector (vec_id, embedding, label): its links and the smallest id it is connected with.

    Only vectors with the same label link.  Vectors that are null, zero,
    hold a null or non-finite component, or have no label link with nothing
    and stand for themselves.  Vectors of different length never link.
    """
    spark, kinds, reach = vectors.sparkSession, dict(vectors.dtypes), 2 - 2 * cosine
    key = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary"
    valid = write_new_table(spark, vectors.select("vec_id", "label", "embedding").mapInArrow(_valid, key), "vectors")
    classes = write_new_table(
        spark, valid.where("vector is not null").groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vector_classes")
    cells = classes.select("node", "copies", "label", "vector").mapInArrow(
        partial(_cells, reach=reach), f"node long, copies long, label {kinds['label']}, vector binary, dim int, "
                                      "block int, x long, y long, home boolean")

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        return _tile(rows, cosine, reach)

    links = write_new_table(spark, _tiles(cells).groupBy(*PLACE, "tile_a", "tile_b")
                            .applyInPandas(tile, "node long, n_links long, other long"), "vector_links")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n"))
    components = connected_components(links.where("node != other"), "node", "other")
    placed = (classes.join(counts, "node", "left")
              .join(components.withColumnRenamed("id", "node"), "node", "left")
              .withColumn("component", F.coalesce("component_id", "node")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("smallest"))
    known = placed.join(smallest, "component").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "smallest",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    return (valid.join(known, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_links(spark, base_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and its group."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
