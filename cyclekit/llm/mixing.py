"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed position between 0 and 2**60 from a hash of its
id and text.  A source's target is met by whole passes over the source plus
the documents below a threshold position.  The threshold comes from nested
histograms: words are summed by source and hash bucket, the bucket in which
the running sum crosses the budget is split into finer buckets, and so on
until it holds a single position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclekit.sources.sinks import write_new_table

WORD = r"[^\x20\x09-\x0D]+"
POSITION_BITS = 60


def document_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words in ``text``, null has none) and ``position`` (hash of id and text).

    Columns of these names in the input are replaced.
    """
    return (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("position", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)))


def mix_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_repeats: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) get ``weights``, repeating.  They
    share ``share`` times all words; no target passes ``max_repeats`` times
    its source, and what a source cannot take goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_repeats * sizes[s]}
        for s in full or open_:
            targets[s] = max_repeats * sizes[s] if full else unit * weight[s]
        if not full:
            break
        left = max(0.0, left - sum(targets[s] for s in full))
        open_ -= full
    return targets


def mix_plan(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             max_repeats: float = 2.0, bucket_bits: int = 10, max_sources: int = 100_000) -> DataFrame:
    """Per source: its size, target, whole passes and threshold position.

    ``sized`` holds ``source``, ``size`` and ``position``; it is read once per
    level of buckets, so pass a written table.  A run with more than
    ``max_sources`` sources is an error, as the plan is joined by broadcast.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"more than {max_sources} sources; group them before mixing")
    sizes = {r["source"]: r["n"] for r in totals}
    targets = mix_targets(sizes, weights, share, max_repeats)
    rows = []
    for source, n in sizes.items():
        passes = int(targets[source] // n) if n else 0
        rows.append((source, n, float(targets[source]), passes, float(targets[source] - passes * n), 0))
    schema = "source string, source_size long, target double, passes int, budget double, threshold long"
    plan = spark.createDataFrame(rows, schema)
    for low in range(POSITION_BITS - bucket_bits, -1, -bucket_bits):
        # buckets of the part of each source that begins at its threshold so far
        span = F.shiftright(F.col("position") - F.col("threshold"), low)
        inside = (sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"]))
                  .where((F.col("size") > 0) & (F.col("budget") > 0)
                         & (F.col("position") >= F.col("threshold")) & (span < (1 << bucket_bits)))
                  .groupBy(plan["source"], span.alias("bucket"))
                  .agg(F.sum("size").alias("words"), F.min("position").alias("first"),
                       F.max("position").alias("last")))
        running = Window.partitionBy("source").orderBy("bucket")
        crossing = (inside.withColumn("upto", F.sum("words").over(running))
                    .join(F.broadcast(plan.select(F.col("source").alias("s"), "budget")),
                          F.col("source").eqNullSafe(F.col("s")))
                    .where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
                    .select("source", "bucket", "words", "first", "last",
                            (F.col("upto") - F.col("words")).alias("before")).collect())
        if not crossing:
            break
        found, more = {r["source"]: r for r in crossing}, False
        for i, (source, n, target, passes, budget, threshold) in enumerate(rows):
            if (r := found.get(source)) is None:
                continue
            budget, threshold = budget - r["before"], threshold + (r["bucket"] << low)
            if r["first"] == r["last"]:  # one position left: take it if that comes nearer
                threshold, budget = r["first"] + (2 * budget >= r["words"]), 0.0
            more |= budget > 0
            rows[i] = (source, n, target, passes, budget, threshold)
        plan = spark.createDataFrame(rows, schema)
        if not more:
            break
    return plan.drop("budget")


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words taken, repeats counted)."""
    p = F.broadcast(plan.withColumnRenamed("source", "plan_source"))
    copies = F.col("passes") + (F.col("position") < F.col("threshold")).cast("int")
    new = ["source_size", "target", "copies", "taken"]
    kept = sized.drop("plan_source", "passes", "threshold", *new)
    return (kept.join(p, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
            .select(*kept.columns, *new))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    Documents without words take part in whole passes and thresholds like any other.
    """
    columns = docs.columns
    sized = write_new_table(docs.sparkSession, document_sizes(docs).select("source", "size", "position"), "mix_sizes")
    packed = document_sizes(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"))
    mixed = apply_mix(packed, mix_plan(sized, **options))
    return (mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select(*[F.col("row").getField(c).alias(c) for c in columns]))


def source_mix(spark, base_dir: str) -> DataFrame:
    """Mix all documents: per document its size, its source's size and target, and the words taken."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sized = write_new_table(spark, document_sizes(docs).select("doc_id", "source", "size", "position"), "mix_sizes")
    return apply_mix(sized, mix_plan(sized)).select("doc_id", "size", "source_size", "target", "taken", "copies")
