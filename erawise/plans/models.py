"""Jobs that fit linear models to records: predictions by era, a submission, and main directions.

Rows are only ever added up or scored by Spark.  What is solved in one place is a matrix as
wide as the records have features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise import N_FEATURES
from erawise.functions.paths import file_name
from erawise.operators import records as rec
from erawise.operators.moments import in_order, pair_sums, symmetric
from erawise.plans.analysis import is_finite
from erawise.plans.lines import JobResult
from erawise.session import fresh_dir
from erawise.sources.tables import data_lines, feature_rows, spread

# The functions below run on executors, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def finite_rows(records: DataFrame) -> DataFrame:
    """Records whose features are all finite."""
    return records.where(F.forall("features", is_finite))


def weighted_sum(features: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)


# -- predictions by era -----------------------------------------------------------

def ridge_model(totals: np.ndarray, n_features: int, penalty: float) -> tuple[int, float, np.ndarray]:
    """Rows, intercept and weights that minimise squared errors plus ``penalty`` times squared weights.

    ``totals`` are the pair sums of vectors (1, features, target).
    """
    products = symmetric(totals, n_features + 2)
    count = products[0, 0]
    means = products[0] / count
    spread = products - count * np.outer(means, means)
    inner = slice(1, n_features + 1)
    weights = np.linalg.solve(spread[inner, inner] + penalty * np.eye(n_features), spread[inner, -1])
    return int(count), float(means[-1] - means[inner] @ weights), weights


def earlier_era_models(rows: DataFrame, n_features: int = N_FEATURES, penalty: float = 1.0) -> DataFrame:
    """A ridge regression per era over the labelled rows of all earlier eras.

    ``rows`` has era (a number), features and target.  Returns ``era, train_rows, intercept,
    weights`` for every era with labelled rows before it.  Sums are taken once per era and then
    added up along the eras.
    """
    vector = F.concat(F.array(F.lit(1.0)), "features", F.array(F.coalesce(F.col("target").cast("double"), F.lit(0.0))))
    sums = pair_sums(rows.select("era", vector.alias("vector"), F.col("target").isNotNull().cast("int").alias("weight")),
                     "era", n_features + 2)
    before = Window.partitionBy("pair").orderBy("era").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (sums.withColumn("total", F.sum("total").over(before)).where("total is not null")
               .groupBy("era").agg(in_order().alias("totals")).where("totals[0] > 0"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = [ridge_model(np.array(t), n_features, penalty) for t in batch.column("totals").to_pylist()]
            count, intercept, weights = zip(*models) if models else ((), (), ())
            yield pa.record_batch({"era": batch.column("era"), "train_rows": pa.array(count, pa.int64()),
                                   "intercept": pa.array(intercept, pa.float64()),
                                   "weights": pa.array(weights, pa.list_(pa.float64()))})

    return earlier.mapInArrow(solve, "era int, train_rows long, intercept double, weights array<double>")


def run_walk_forward_job(records: DataFrame, out_dir: str) -> JobResult:
    """Predict each era's targets with a model of all earlier eras, and measure the error.

    Eras count if they are named ``era`` and a number of up to nine digits, which gives their order.
    ``<out_dir>/models`` has the models, ``<out_dir>/predictions`` a row per record of their eras.
    The result has ``era, train_rows, intercept, weights, mse``; mse is null without labelled rows.
    """
    spark = records.sparkSession
    numbered = finite_rows(records).where(F.col("era").rlike(r"^era[0-9]{1,9}\z"))
    rows = numbered.withColumn("era", F.substring("era", 4, 9).cast("int"))
    models, predictions = f"{out_dir}/models", f"{out_dir}/predictions"
    fitted = earlier_era_models(spread(rows))
    fitted.write.parquet(models)
    fitted = spark.read.schema(fitted.schema).parquet(models)
    predicted = rows.join(fitted, "era").select(
        "id", "era", "data_type", "target",
        (F.col("intercept") + weighted_sum(F.col("features"), F.col("weights"))).alias("prediction"))
    predicted.write.parquet(predictions)
    predicted = spark.read.schema(predicted.schema).parquet(predictions)
    errors = predicted.groupBy("era").agg(F.avg((F.col("target") - F.col("prediction")) ** 2).alias("mse"))
    result = fitted.join(errors, "era").select("era", "train_rows", "intercept", "weights", "mse")
    return JobResult(result, {"models": models, "predictions": predictions}, tables={"predictions": predicted})


def walk_forward_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a linear model of all earlier eras predicts each era."""
    return run_walk_forward_job(feature_rows(spark, tables_dir), fresh_dir(spark, "walk_forward")).result


# -- main directions -----------------------------------------------------------------

def feature_components(records: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Principal components of the features per data split: ``data_type, component, variance, direction``.

    Components are numbered from 1 by falling population variance.  Features are centred, not scaled.
    """
    vector = F.concat(F.array(F.lit(1.0)), "features").alias("vector")
    rows = spread(finite_rows(records)).select("data_type", vector, F.lit(1).alias("weight"))
    sums = pair_sums(rows, "data_type", n_features + 1).groupBy("data_type").agg(in_order().alias("totals"))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, totals in zip(*(batch.column(c).to_pylist() for c in ("data_type", "totals"))):
                products = symmetric(np.array(totals), n_features + 1)
                means = products[0, 1:] / products[0, 0]
                variances, directions = np.linalg.eigh(products[1:, 1:] / products[0, 0] - np.outer(means, means))
                yield pa.record_batch({
                    "data_type": pa.array([split] * n_features, pa.string()),
                    "component": np.arange(1, n_features + 1, dtype=np.int32),
                    "variance": np.maximum(variances[::-1], 0.0), "direction": pa.array(list(directions.T[::-1]))})

    return sums.mapInArrow(turn, "data_type string, component int, variance double, direction array<double>")


def feature_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main directions in which the features vary together, per data split."""
    return feature_components(feature_rows(spark, tables_dir))


# -- submission -------------------------------------------------------------------------

def run_submission_job(lines: DataFrame, out_dir: str, n_features: int = N_FEATURES, penalty: float = 0.01) -> JobResult:
    """Train on the training files, and predict every record of the tournament files.

    A logistic regression is fitted to all labelled records of ``training_data.csv`` files; the
    job fails unless both targets occur.  NaN and infinite features count as the mean of the
    feature's finite training values.  Returns ``file_path, line_no, id, probability`` and writes
    ``id,probability`` lines with a header to ``<out_dir>/submissions/file_path=<path>``.
    """
    spark = lines.sparkSession
    name = file_name(F.col("file_path"))
    chosen = lines.where(name.isin("training_data.csv", "tournament_data.csv"))
    parsed = rec.accepted(rec.parse_lines(spread(chosen), keep=["file_path", "line_no"]))
    parsed.write.parquet(f"{out_dir}/records")
    records = spark.read.schema(parsed.schema).parquet(f"{out_dir}/records")
    training = records.where((name == "training_data.csv") & F.col("target").isin(0, 1)).select("features", "target")
    finite = [F.avg(F.when(is_finite(F.col("features")[i]), F.col("features")[i])) for i in range(n_features)]
    facts = training.agg(F.min("target").alias("low"), F.max("target").alias("high"), F.array(*finite).alias("means")).first()
    if facts.low == facts.high:
        raise ValueError("the training records need both targets, 0 and 1")
    means = F.array(*[F.lit(0.0 if mean is None else mean) for mean in facts.means])
    filled = F.zip_with("features", means, lambda x, mean: F.when(is_finite(x), x).otherwise(mean))
    # Centred features don't change the probabilities, and the search for the best weights ends sooner.
    centred = F.zip_with(filled, means, lambda x, mean: x - mean)
    # Spark halves the penalty.
    model = LogisticRegression(labelCol="target", regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=1000) \
        .fit(training.select(array_to_vector(centred).alias("features"), F.col("target").cast("double").alias("target")))
    # A fitted model holds its session, which can't be sent to tasks once metrics were observed; its weights can.
    weights = F.array(*[F.lit(float(weight)) for weight in model.coefficients])
    probability = 1 / (1 + F.exp(-(F.lit(model.intercept) + weighted_sum(centred, weights))))
    unique = records.where(name == "tournament_data.csv") \
        .select("file_path", "line_no", "id", probability.alias("probability")).dropDuplicates(["file_path", "line_no"])
    unique.write.parquet(f"{out_dir}/predictions")
    result = spark.read.schema(unique.schema).parquet(f"{out_dir}/predictions")
    (result.repartitionByRange("file_path", "line_no").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "id", "probability").write.partitionBy("file_path").csv(f"{out_dir}/submissions", header=True))
    return JobResult(result, {"predictions": f"{out_dir}/predictions", "submissions": f"{out_dir}/submissions"})


def tournament_submission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of target 1 for all tournament records, from a model of the training files."""
    return run_submission_job(data_lines(spark, tables_dir), fresh_dir(spark, "submission")).result
