"""Queries that relate eras, features and the target: what is stable, what drifts, what is alike.

NaN and infinite feature values would spoil a whole statistic, so they are left out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.operators import records as rec
from erawise.operators.aggregate import mean_vectors
from erawise.plans.lines import JobResult, data_files
from erawise.plans.live import once_per_message, with_window
from erawise.session import fresh_dir
from erawise.sources.tables import data_lines, feature_rows, live_lines, spread

# Training eras are compared in this many blocks, so that no task holds all of them.
ERA_BLOCKS = 16
# Distances closer than this are equal.
SAME_DISTANCE = 1e-9
# Sketches of this size are off by about 0.003 in the share of values up to a number.
SKETCH_SIZE = 1600
# Distributions are compared at so many steps.
GRID = 400


def is_finite(value):
    """True for numbers other than NaN and the infinities."""
    return F.abs(value) < float("inf")


def finite_values(records: DataFrame, *keep: str) -> DataFrame:
    """One row per record and finite feature value: ``keep``, ``feature`` (from 0), ``value``."""
    return records.select(*keep, F.posexplode("features").alias("feature", "value")).where(is_finite(F.col("value")))


# -- drift of the live feed ---------------------------------------------------

def training_values(lines: DataFrame) -> DataFrame:
    """``feature, value`` of all training records in data files."""
    return finite_values(rec.accepted(rec.parse_lines(spread(data_files(lines)))).where("data_type = 'train'"))


def daily_values(messages: DataFrame) -> DataFrame:
    """``window_start, feature, value`` of all live records, by one-day window of the event time."""
    days = with_window(once_per_message(messages.select("msg_id", "event_time", "value")), label=False)
    return finite_values(rec.accepted(rec.parse_lines(days, keep=["window_start"])), "window_start")


def live_drift(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """How far each feature's mean lies from training, per day of live messages.

    ``shift`` counts standard deviations of the training values; it is null where these are all
    equal, or so close that their squared differences vanish.  Values are added up within each task first, so one row per day and feature is shuffled.
    """
    value = F.col("value")
    trained = training_values(lines).groupBy("feature").agg(
        F.avg(value).alias("train_mean"),
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("spread"))
    live = daily_values(messages).groupBy("window_start", "feature").agg(
        F.count(value).alias("live_values"), F.avg(value).alias("live_mean"))
    # One row per feature, so it can always be broadcast.
    return live.join(F.broadcast(trained), "feature").select(
        "window_start", "feature", "live_values", "live_mean", "train_mean",
        F.try_divide(F.col("live_mean") - F.col("train_mean"), F.col("spread")).alias("shift"))


def live_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each feature per day of the live feed, against all training lines."""
    return live_drift(live_lines(spark, tables_dir), data_lines(spark, tables_dir))


def sketch_distance(live: str, trained: str):
    """The greatest difference between the shares of values up to any number in two sketches.

    Each sketch gives as many numbers as ``GRID``, at equal steps of its share.  On the way through
    all of them in order, each adds its step to the difference or takes it off.
    """
    ranks = F.lit([(i + 0.5) / GRID for i in range(GRID)])

    def steps(sketch: str, step: int):
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(step).alias("step")))

    def passed(state, point):
        best = F.when(point.x > state.x, F.greatest(state.best, F.abs(state.ahead))).otherwise(state.best)
        return F.struct(point.x.alias("x"), (state.ahead + point.step).alias("ahead"), best.alias("best"))

    start = F.struct(F.lit(float("-inf")).alias("x"), F.lit(0).alias("ahead"), F.lit(0).alias("best"))
    return F.aggregate(F.array_sort(F.concat(steps(live, 1), steps(trained, -1))), start, passed, lambda end: end.best / GRID)


def run_distribution_drift_job(messages: DataFrame, lines: DataFrame, out_dir: str) -> JobResult:
    """How far the distribution of each feature lies from training, per day and over all days.

    ``<out_dir>/days`` keeps a sketch of the live values per day and feature.  Sketches merge, so
    longer spans need no second look at the messages; the rows with a null window are made so.
    ``distance`` may be off by 0.01.
    """
    spark = messages.sparkSession
    value = F.col("value")
    trained = training_values(lines).groupBy("feature").agg(F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("trained"))
    days = daily_values(messages).groupBy("window_start", "feature").agg(
        F.count(value).alias("live_values"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
    days.write.parquet(f"{out_dir}/days")
    days = spark.read.schema(days.schema).parquet(f"{out_dir}/days")
    whole = days.groupBy("feature").agg(F.sum("live_values").alias("live_values"),
                                        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    spans = days.unionByName(whole.withColumn("window_start", F.lit(None).cast("timestamp")))
    # One row per feature, so it can always be broadcast.
    result = spans.join(F.broadcast(trained), "feature").select(
        "window_start", "feature", "live_values", sketch_distance("sketch", "trained").alias("distance"))
    return JobResult(result, {"days": f"{out_dir}/days"}, tables={"days": days})


def live_distribution_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each feature's whole distribution, per day of the live feed and over all days."""
    return run_distribution_drift_job(live_lines(spark, tables_dir), data_lines(spark, tables_dir),
                                      fresh_dir(spark, "distribution_drift")).result


# -- features and the target --------------------------------------------------

def era_correlations(records: DataFrame) -> DataFrame:
    """Correlation of each feature with the target in each era: ``era, feature, corr``.

    Eras in which either takes only one value have no correlation and no row.
    """
    value, target = F.col("value"), F.col("target").cast("double")
    return (finite_values(records.where("target is not null"), "era", "target").groupBy("era", "feature")
            .agg(F.when((F.min(value) < F.max(value)) & (F.min(target) < F.max(target)), F.try_divide(
                F.covar_pop(value, target), F.stddev_pop(value) * F.stddev_pop(target))).alias("corr"))
            .where("corr is not null"))


def run_stability_job(records: DataFrame, out_dir: str) -> JobResult:
    """Write the correlation per era and feature; return its mean and deviation over the eras."""
    correlations = era_correlations(records)
    correlations.write.parquet(out_dir)
    result = (records.sparkSession.read.schema(correlations.schema).parquet(out_dir).groupBy("feature")
              .agg(F.count("corr").alias("eras"), F.avg("corr").alias("mean_corr"),
                   F.stddev_samp("corr").alias("sd_corr")))
    return JobResult(result, {"correlations": out_dir})


def feature_target_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steadily each feature relates to the target: ``feature, eras, mean_corr, sd_corr``."""
    return run_stability_job(feature_rows(spark, tables_dir), fresh_dir(spark, "era_correlations")).result


# -- similar eras ---------------------------------------------------------------

def nearest_training_eras(records: DataFrame, nearest: int = 5) -> DataFrame:
    """For each era with test or live rows, the training eras with the closest mean vectors.

    Every wanted era meets every block of training eras and keeps the block's nearest ones, with
    all that tie with the last of them; these few are then ranked.  Equal distances rank by the
    training era's name.
    """
    kind = F.when(F.col("data_type") == "train", "train").when(F.col("data_type").isin("test", "live"), "wanted")
    whole = records.where(F.forall("features", is_finite)).withColumn("kind", kind).where("kind is not null")
    means = mean_vectors(whole, ["era", "kind"])
    blocks = (means.where("kind = 'train'").groupBy(F.pmod(F.hash("era"), F.lit(ERA_BLOCKS)).alias("block"))
              .agg(F.collect_list(F.struct("era", "means")).alias("training")))
    wanted = means.where("kind = 'wanted'").select(
        "era", "means", F.explode(F.sequence(F.lit(0), F.lit(ERA_BLOCKS - 1))).alias("block"))

    def distance(other):
        squares = F.zip_with("means", other.means, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))

    compared = wanted.join(blocks, "block").select("era", F.array_sort(F.transform("training", lambda other: F.struct(
        distance(other).alias("distance"), other.era.alias("training_era")))).alias("found"))
    last = F.element_at("found", F.least(F.size("found"), F.lit(nearest))).distance
    close = compared.withColumn("last", last).select("era", F.inline(F.filter(
        "found", lambda f: f.distance <= F.col("last") + SAME_DISTANCE)))
    by_distance = Window.partitionBy("era").orderBy("distance", "training_era")
    apart = F.coalesce(F.col("distance") - F.lag("distance").over(by_distance) >= SAME_DISTANCE, F.lit(False))
    tied = close.withColumn("apart", apart.cast("int")).withColumn("tie", F.sum("apart").over(by_distance))
    rank = F.row_number().over(Window.partitionBy("era").orderBy("tie", "training_era"))
    return tied.withColumn("rank", rank).where(F.col("rank") <= nearest).select("era", "rank", "training_era", "distance")


def nearest_training_eras_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five training eras most like each era to be predicted: ``era, rank, training_era, distance``."""
    return nearest_training_eras(feature_rows(spark, tables_dir))
