"""Iterative graph algorithms as DataFrame jobs: weighted PageRank and connected components.

The graph is first reduced to one row per edge (with its weight), so the
iterations run over the edge table, never over raw trips.  Each round is a
join of the current scores (or merges) with the edges and a grouped
aggregation; the state is written to the shared folder, which cuts the
lineage and lets a lost executor's work start from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclekit.operators.joins import DEFAULT_BROADCAST_ROWS
from cyclekit.session import shared_dir
from cyclekit.sources.sinks import write_new_table


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
                      damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000,
                      check_every: int = 5) -> DataFrame:
    """PageRank with edge weights, uniform teleport and dangling mass spread evenly.

    The scores solve r(v) = (1-d)/N + d * sum_u r(u) w(u,v)/W(u) + d * D/N, where
    W(u) is u's total outgoing weight and D the total score of nodes without
    out-edges; they sum to 1.  Because they always sum to 1, the teleport and
    dangling terms together are (1 - d*S)/N, S being the total pushed along
    edges in the round.  Each round is one job: the score vector (one row
    per node) is broadcast to the cached edge table, pushed scores are
    summed per destination and cached while their total S is computed.
    Every ``check_every`` rounds the scores are checkpointed to the shared
    folder (bounding recomputation after a lost executor) and the loop stops
    once their L1 change is below ``tol``; scores that have not settled after
    ``max_iter`` rounds are an error.  Returns (id, score).
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    e = e.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
    nodes = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    # a zero-weight self edge per node makes every node a destination in every round,
    # so each round's pushed scores already list all nodes
    e = e.unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                                   F.lit(0.0).alias("p")))
    e = e.checkpoint().persist()
    n = e.select("src").distinct().count()
    if n == 0:
        return e.select(F.col("src").alias("id"), F.lit(None).cast("double").alias("score"))
    r = e.select(F.col("src").alias("id")).distinct().withColumn("r", F.lit(1.0 / n))
    # the score vector has one row per node; it is broadcast only when that count is small
    scores = (lambda df: F.broadcast(df)) if n <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    checked = r.checkpoint()
    pushed_prev = None
    for k in range(1, max_iter + 1):
        pushed = (e.join(scores(r), e["src"] == r["id"])
                  .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
                  .persist())
        total = pushed.agg(F.sum("c")).first()[0] or 0.0
        if pushed_prev is not None:
            pushed_prev.unpersist()
        pushed_prev = pushed
        r = pushed.select("id", (F.lit(damping) * F.col("c")
                                 + F.lit((1.0 - damping * total) / n)).alias("r"))
        if k % check_every == 0:
            r = r.checkpoint()
            change = (r.join(checked.withColumnRenamed("r", "r0"), "id")
                      .agg(F.sum(F.abs(F.col("r") - F.col("r0")))).first()[0])
            checked = r
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"scores still change by more than {tol} after {max_iter} rounds")
    r = r.checkpoint()
    for df in (e, pushed_prev):
        if df is not None:
            df.unpersist()
    return r.select("id", F.col("r").alias("score"))


def _smallest_first(links: DataFrame) -> DataFrame:
    """Links between different nodes, each pair once."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str,
                         groups: Sequence[str] = ()) -> DataFrame:
    """Undirected connected components by contracting the graph.

    Nodes are the ids on either side of an edge, within each group of
    ``groups`` (e.g. per city).  Every round merges each node into the first
    of itself and its neighbours in a random order, and goes on with the links
    that still join different nodes.  A new order leaves at most about three
    quarters of the nodes on average, so a long chain takes a few dozen
    rounds; each order serves twice, as a hub's neighbours then all merge at
    once.  Returns (*groups, id, component_id), the component id being its
    smallest node id.
    """
    spark, g = edges.sparkSession, list(groups)

    def node(end: str) -> Column:
        return F.struct(*g, F.col(end).alias("id")) if g else F.col(end)

    links = write_new_table(spark, edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
                            .select(node(src).alias("a"), node(dst).alias("b")).distinct(), "component_links")
    rounds = []
    while not rounds or not links.isEmpty():
        draw = F.lit(len(rounds) // 2)
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("x"))
        first = ends.groupBy("x.node").agg(F.min(F.struct(F.xxhash64("x.other", draw).alias("order"),
                                                          F.col("x.other").alias("into"))).alias("first"))
        own = F.struct(F.xxhash64("node", draw).alias("order"), F.col("node").alias("into"))
        merged = write_new_table(spark, first.select("node", F.least("first", own)["into"].alias("into")), "component_merges")
        rounds.append(merged)
        for end in ("a", "b"):
            links = (links.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end))
        links = write_new_table(spark, _smallest_first(links), "component_links")
    # follow the merges from the last round, which has the fewest nodes, back to the first
    placed = rounds.pop()
    for depth, merged in enumerate(reversed(rounds), 1):
        later = placed.select(F.col("node").alias("into"), F.col("into").alias("last"))
        placed = merged.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
        if depth % 5 == 0:
            placed = write_new_table(spark, placed, "component_merges")
    smallest = placed.groupBy("into").agg(F.min("node").alias("smallest"))
    found = write_new_table(spark, placed.join(smallest, "into").select("node", "smallest"), "components")
    if g:
        return found.select(*[F.col("node")[c].alias(c) for c in g], F.col("node")["id"].alias("id"),
                            F.col("smallest")["id"].alias("component_id"))
    return found.select(F.col("node").alias("id"), F.col("smallest").alias("component_id"))
