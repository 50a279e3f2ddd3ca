"""Customer segments, repeat-purchase propensity and product demand forecasts.

Features are per-customer or per-product aggregates of the fact, computed as
partial aggregates; model fitting uses Spark MLlib, whose iterations run as
distributed jobs, and only model parameters come back to the driver.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.plans.model import RetailModel
from starling.session import shared_dir


def latest_order_date(fact: DataFrame) -> dt.date | None:
    """The latest non-NULL order date of the fact (one aggregate row)."""
    return fact.where(F.col("order_date").isNotNull()).agg(F.max("order_date")).first()[0]


def fit_detached(pipeline: Pipeline, features: DataFrame) -> PipelineModel:
    """Fit on ``features`` written once to the shared folder, and return the model as saved and reloaded.

    The written features cut the lineage for the fit's many passes; the
    reloaded model carries no training summary, so scoring closures hold no
    reference to the session that trained it. Both folders are removed after.
    """
    spark = features.sparkSession
    model_path = f"{shared_dir(spark)}/starling-models/{uuid.uuid4().hex}"
    with written(features) as train:
        pipeline.fit(train).write().save(model_path)
    try:
        return PipelineModel.load(model_path)
    finally:
        _remove(spark, model_path)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextlib.contextmanager
def written(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once to the shared folder and read back, for the many passes of a model fit.

    Cuts the lineage so each iteration reads compact features instead of
    recomputing them from the raw tables; the folder is removed afterwards.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/starling-model-inputs/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _remove(spark, path)


def customer_behaviour(fact: DataFrame, as_of) -> DataFrame:
    """Per customer with dated lines up to ``as_of``: recency, orders, spend, tenure and mean order value."""
    as_of = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    dated = fact.where(F.col("order_date").isNotNull() & (F.col("order_date") <= as_of))
    per_order = dated.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"), F.sum("total_price").cast("double").alias("value")
    )
    return per_order.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("revenue"),
        F.datediff(as_of, F.min("order_date")).alias("tenure_days"),
        F.avg("value").alias("avg_order_value"),
    )


def _log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in cols})


# --- segments ---------------------------------------------------------------------------------

SEGMENT_FEATURES = ["recency_days", "orders", "revenue"]


def segment_customers(fact: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of customers on log-scaled, standardised recency, frequency and spend.

    Segments are numbered by ascending mean spend, so segment numbers are
    comparable between runs.
    """
    behaviour = _log_features(customer_behaviour(fact, latest_order_date(fact)), SEGMENT_FEATURES)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
    ])
    scored = fit_detached(pipeline, behaviour).transform(behaviour)
    order = scored.groupBy("cluster").agg(F.avg("revenue").alias("_mean_spend"))
    ranked = order.select("cluster", (F.rank().over(Window.orderBy("_mean_spend", "cluster")) - 1).alias("segment"))
    return scored.join(ranked, "cluster", "inner").select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "orders", F.col("revenue").alias("monetary")
    )


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour segments of customers by clustering recency, frequency and spend."""
    return segment_customers(RetailModel(spark, source_dir).fact)


# --- repeat-purchase propensity -------------------------------------------------------------------

PROPENSITY_FEATURES = ["recency_days", "orders", "revenue", "tenure_days", "avg_order_value"]


def repeat_labels(fact: DataFrame, cutoff, horizon_days: int) -> DataFrame:
    """Customers with a dated order in the ``horizon_days`` after ``cutoff``."""
    cutoff = F.lit(cutoff) if isinstance(cutoff, dt.date) else cutoff
    later = fact.where((F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, horizon_days)))
    return later.select("customer_id").distinct().withColumn("label", F.lit(1.0))


def propensity_training_set(fact: DataFrame, cutoff, horizon_days: int = 90) -> DataFrame:
    """Behaviour up to ``cutoff`` labelled with whether the customer ordered within the horizon after it."""
    features = _log_features(customer_behaviour(fact, cutoff), PROPENSITY_FEATURES)
    return features.join(repeat_labels(fact, cutoff, horizon_days), "customer_id", "left").fillna(0.0, ["label"])


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in PROPENSITY_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def repeat_propensity(fact: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Chance of each customer ordering again within ``horizon_days`` of the latest order date.

    Trained on the history up to ``horizon_days`` before the latest order
    date, where the outcome is known, and applied to the whole history.
    """
    as_of = latest_order_date(fact)
    train = propensity_training_set(fact, as_of - dt.timedelta(days=horizon_days), horizon_days)
    model = fit_detached(propensity_pipeline(), train)
    current = _log_features(customer_behaviour(fact, as_of), PROPENSITY_FEATURES)
    scored = model.transform(current)
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("probability"),
        "recency_days", "orders", "revenue",
    )


def repeat_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of ordering again within 90 days, trained on past order history."""
    return repeat_propensity(RetailModel(spark, source_dir).fact, 90)


# --- demand forecast -----------------------------------------------------------------------------------

def daily_units(fact: DataFrame) -> DataFrame:
    """Units sold per (product, order date)."""
    return fact.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(
        F.sum("qty").cast("double").alias("units")
    )


def forecast_demand(fact: DataFrame, horizon_days: int = 28, weeks: int = 13,
                    as_of: dt.date | None = None) -> DataFrame:
    """Daily units per product for the ``horizon_days`` after the last order date.

    The forecast is the product's mean daily units over the trailing
    ``weeks`` weeks, days without sales counting as zero. Every product with
    any sales gets a forecast (zero when dormant); output is products times
    horizon rows.
    """
    last = F.lit(as_of if as_of is not None else latest_order_date(fact))
    units = daily_units(fact.where(F.col("order_date") <= last))
    recent = units.where(F.col("order_date") >= F.date_sub(last, weeks * 7 - 1))
    level = recent.groupBy("product_id").agg((F.sum("units") / F.lit(weeks * 7)).alias("units_forecast"))
    products = units.select("product_id").distinct()
    days = products.select(
        "product_id",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"),
    )
    return days.join(level, "product_id", "left").select(
        "product_id", "forecast_date", F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast")
    )


def daily_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast daily units per product for the next 28 days from order-line history."""
    return forecast_demand(RetailModel(spark, source_dir).fact, 28)
