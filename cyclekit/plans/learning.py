"""Models on trip data with Spark MLlib: rider type, station profiles, station demand.

Features are built with DataFrame expressions and aggregations; fitting and
scoring use MLlib estimators, which train on partitioned data (no sample
is pulled to the driver).  Fitted models are saved to the shared folder
and loaded back for scoring, as a scheduled scoring job would.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.functions.dates import iso_day_of_week
from cyclekit.operators.joins import broadcast_if_small
from cyclekit.plans.cleaning import clean_calendar_days, clean_london_holidays, clean_london_journeys
from cyclekit.session import new_output_path
from cyclekit.sources.sinks import write_new_table
from cyclekit.sources.tables import read_table

# ----------------------------------------------------------- rider type model
TRAIN_BEFORE = "2018-07-01"


def rider_features(trips: DataFrame) -> DataFrame:
    """Trip features for telling casual riders from members (member type is not used).

    Hour of the week (casual riding peaks at weekend middays, an interaction
    of day and hour), month, ride length, and whether the trip returns to its
    start or has no end station.
    """
    start = F.col("start_date")
    return trips.select(
        "*",
        ((iso_day_of_week(start) - 1) * 24 + F.hour(start)).cast("double").alias("f_hour_of_week"),
        (F.month(start) - 1).cast("double").alias("f_month"),
        F.log1p(F.greatest(F.col("duration").cast("double"), F.lit(0.0))).alias("f_log_duration"),
        F.when(F.col("end_station_number") == F.col("start_station_number"), 1.0)
        .otherwise(0.0).alias("f_round_trip"),
        F.when(F.col("end_station_number").isNull(), 1.0).otherwise(0.0).alias("f_no_end"),
    )


def rider_type_pipeline() -> Pipeline:
    """Indicators for hour of week, month and ride-length band, then logistic regression.

    Ride-length bands are quantiles of the training data (twenty), fitted
    with Spark's approximate quantiles, so the shape of the duration effect
    is learned without a pass through the driver.
    """
    bands = QuantileDiscretizer(inputCol="f_log_duration", outputCol="f_duration_band", numBuckets=20)
    encode = OneHotEncoder(inputCols=["f_hour_of_week", "f_month", "f_duration_band"],
                           outputCols=["v_hour_of_week", "v_month", "v_duration_band"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["v_hour_of_week", "v_month", "v_duration_band", "f_log_duration", "f_round_trip",
                   "f_no_end"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[bands, encode, assemble, model])


def member_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on trips before mid-2018, save the model, and score every later labelled trip.

    Returns (start_date, start_station_number, bike_number, member_type, p_casual).
    """
    trips = read_table(spark, base_dir, "washington_trips").where(
        F.col("member_type").isin("Member", "Casual"))
    labelled = rider_features(trips).withColumn(
        "label", F.when(F.col("member_type") == "Casual", 1.0).otherwise(0.0))
    train = labelled.where(F.col("start_date") < F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))
    fitted = rider_type_pipeline().fit(train)
    path = new_output_path(spark, "member_type_model")
    fitted.write().save(path)
    scorer = PipelineModel.load(path)
    later = labelled.where(F.col("start_date") >= F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))
    scored = scorer.transform(later)
    return scored.select("start_date", "start_station_number", "bike_number", "member_type",
                         vector_to_array("probability")[1].alias("p_casual"))


# ------------------------------------------------------ station usage clusters
DAY_PARTS = (0, 7, 10, 16, 19)  # first hours: night, morning rush, midday, evening rush, evening
RUSH_SLOTS = (1, 3)  # working days come first, then the same parts of weekend days
WEEKEND_SLOTS = tuple(range(len(DAY_PARTS), 2 * len(DAY_PARTS)))
USUAL_DEPARTURES = 50  # departures of average timing added to every station, so that quiet ones stay near the average
CLEAR_DIFFERENCE = 1.15  # a group is named for a share this many times the average


def station_slot_counts(journeys: DataFrame) -> DataFrame:
    """Per station: departures, and how many fall in each part of working and weekend days."""
    part = sum(((F.hour("StartDate") >= hour).cast("int") for hour in DAY_PARTS[1:]), F.lit(0))
    slot = part + F.when(iso_day_of_week("StartDate") > 5, len(DAY_PARTS)).otherwise(0)
    return (journeys.where(F.col("StartDate").isNotNull()).groupBy(F.col("StartStationId").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.array(*[F.count_if(slot == i) for i in range(2 * len(DAY_PARTS))]).alias("slots")))


def cluster_stations(counts: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Group stations by when people leave them, from :func:`station_slot_counts`.

    K-means groups stations by the share of their departures in each slot.  A
    group whose weekend share is clearly above that of all stations is
    'leisure', one with a clearly higher rush-hour share 'commuter', any other
    'mixed'.
    """
    n_slots = 2 * len(DAY_PARTS)
    sums = counts.agg(F.sum("departures"), *[F.sum(F.col("slots")[i]) for i in range(n_slots)]).first()
    usual = [(n or 0) / (sums[0] or 1) for n in sums[1:]]
    within = lambda slots: sum((F.col("slots")[i] for i in slots), F.lit(0))
    shares = [(F.col("slots")[i] + USUAL_DEPARTURES * usual[i]) / (F.col("departures") + USUAL_DEPARTURES)
              for i in range(n_slots)]
    profiles = counts.withColumn("features", array_to_vector(F.array(*shares)))
    if sums[0]:
        profiles = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles).transform(profiles)
    else:
        profiles = profiles.withColumn("cluster", F.lit(0))
    above = lambda slots: (F.sum(within(slots)) / F.sum("departures")
                           >= CLEAR_DIFFERENCE * sum(usual[i] for i in slots))
    named = profiles.groupBy("cluster").agg(
        F.when(above(WEEKEND_SLOTS), "leisure").when(above(RUSH_SLOTS), "commuter").otherwise("mixed").alias("usage_type"))
    return profiles.join(broadcast_if_small(named), "cluster").select(
        "station_id", "departures", "cluster", "usage_type",
        (within(RUSH_SLOTS) / F.col("departures")).alias("rush_hour_share"),
        (within(WEEKEND_SLOTS) / F.col("departures")).alias("weekend_share"))


def station_usage_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster London stations by their weekly departure profile.

    The counts per station are written once and serve fitting, assigning and
    naming.  The assignment is written as a table and returned: (station_id,
    departures, cluster, usage_type, rush_hour_share, weekend_share).
    """
    journeys = clean_london_journeys(read_table(spark, base_dir, "london_journeys"), keep_time=True)
    counts = write_new_table(spark, station_slot_counts(journeys), "station_slot_counts")
    return write_new_table(spark, cluster_stations(counts), "station_usage_clustering")


# ------------------------------------------------------------ demand forecast
HORIZON_DAYS = 7


def daily_demand_forecast(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Forecast daily departures per London station for the week after the data ends.

    A station's forecast for a day is its long-run daily departure rate (all
    departures over all days of the history, days without trips included)
    times the network-wide factor of that weekday (mean departures on that
    weekday over the mean of all days, holidays left out), times the
    network-wide holiday factor (holiday mean over working-day mean) when
    the day is a public holiday.  Station rates use the whole history, and
    the weekday and holiday shapes are pooled over all stations, which keeps
    the variance low for quiet stations.  The per-(station, day) counts are
    cached while the scalars are computed; the forecast is written as a
    table.  ``as_of`` (a date) forecasts the week after that day from the
    trips up to it, for back-testing.  Returns (station_id, forecast_date,
    day_of_week, is_holiday, forecast_departures).
    """
    j = clean_london_journeys(read_table(spark, base_dir, "london_journeys"))
    j = j.where(F.col("StartDate").isNotNull())
    if as_of is not None:
        j = j.where(F.col("StartDate") <= F.lit(as_of))
    daily = j.groupBy(F.col("StartStationId").alias("station_id"), F.col("StartDate").alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    holidays = (clean_london_holidays(read_table(spark, base_dir, "london_holidays"))
                .where(F.col("Date").isNotNull()).select(F.col("Date").alias("d")).distinct()
                .withColumn("is_holiday", F.lit(True)))
    calendar = (clean_calendar_days(read_table(spark, base_dir, "calendar_days"))
                .groupBy(F.col("Date").alias("d")).agg(F.min("DayOfWeek").alias("day_name")))
    daily = daily.persist()
    try:
        return _forecast(spark, daily, holidays, calendar)
    finally:
        daily.unpersist()


def _forecast(spark: SparkSession, daily: DataFrame, holidays: DataFrame,
              calendar: DataFrame) -> DataFrame:
    """The forecast from per-(station, day) departures; writes and returns the forecast table."""
    span = daily.agg(F.min("d").alias("first"), F.max("d").alias("last")).first()
    if span.last is None:
        return spark.createDataFrame([], "station_id int, forecast_date date, day_of_week string, "
                                         "is_holiday boolean, forecast_departures double")
    n_days = (span.last - span.first).days + 1

    # network-wide shapes over every day of the history (days without trips count 0)
    all_days = spark.range(1).select(
        F.explode(F.sequence(F.lit(span.first), F.lit(span.last))).alias("d"))
    network = (all_days.join(daily.groupBy("d").agg(F.sum("n").alias("n")), "d", "left")
               .fillna(0, ["n"]).join(holidays, "d", "left"))
    ordinary = network.where(F.col("is_holiday").isNull())
    overall = ordinary.agg(F.avg("n")).first()[0] or 0.0
    weekday_factor = (ordinary.groupBy(iso_day_of_week("d").alias("dow"))
                      .agg((F.avg("n") / F.lit(overall) if overall else F.lit(1.0)).alias("dow_factor")))
    factor = network.agg(
        (F.avg(F.when(F.col("is_holiday").isNotNull(), F.col("n")))
         / F.avg(F.when(F.col("is_holiday").isNull() & (iso_day_of_week("d") <= 5), F.col("n"))))
    ).first()[0] or 1.0

    rates = daily.groupBy("station_id").agg((F.sum("n") / F.lit(float(n_days))).alias("rate"))
    horizon = F.sequence(F.date_add(F.lit(span.last), 1), F.date_add(F.lit(span.last), HORIZON_DAYS))
    future = rates.select("station_id", "rate", F.explode(horizon).alias("d"))
    future = (future.join(holidays, "d", "left").join(calendar, "d", "left")
              .withColumn("dow", iso_day_of_week("d"))
              .join(broadcast_if_small(weekday_factor), "dow", "left"))
    holiday = F.col("is_holiday").isNotNull()
    result = future.select(
        "station_id", F.col("d").alias("forecast_date"),
        F.coalesce("day_name", F.date_format("d", "EEEE")).alias("day_of_week"),
        holiday.alias("is_holiday"),
        (F.col("rate") * F.coalesce("dow_factor", F.lit(1.0))
         * F.when(holiday, F.lit(float(factor))).otherwise(1.0)).alias("forecast_departures"))
    return write_new_table(spark, result, "daily_demand_forecast")
