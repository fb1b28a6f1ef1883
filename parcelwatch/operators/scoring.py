"""Learned risk scores for open orders (Spark ML logistic regression).

Orders whose first shipment record is older than the lookback window have settled
outcomes and form the training set; recent orders are scored. Features describe the
order and its shipment rows without using the outcome itself: centers, carriers, order
value, destination and channel. Training and scoring run as Spark ML stages on the
executors; only the fitted coefficients live on the driver. Features use an order's first
shipment record and its order row only, which are known at once for old and new orders alike;
outcomes come from later records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.functions import contains_any

CATEGORICAL = ("site_name", "requested_shipping_class", "payment_method", "first_center")
NUMERIC = (
    "total_price_filled", "international", "po_box",
    "first_hour", "first_weekday",
)


def order_features(clean: DataFrame, orders: DataFrame, cfg: Config) -> DataFrame:
    """One row per non-NULL order id with shipments: features and outcome columns.

    Outcome columns: ``first_created``, ``failed`` (some row reports a failure),
    ``first_tracked`` (earliest creation time of a tracked row).
    """
    fails = F.coalesce(F.lower("external_fulfillment_status").contains(cfg.failure_marker), F.lit(False))
    first_entry = F.min(F.struct(
        F.col("created_date_utc"), F.coalesce(F.col("dc"), F.lit("unknown")).alias("center"), fails.alias("failed")))
    shipments = (
        clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("created_date_utc").alias("first_created"),
            first_entry.alias("_first"),
            F.max(fails).alias("failed"),
            F.min(F.when(F.col("tracking_number").isNotNull(), F.col("created_date_utc"))).alias("first_tracked"),
        )
    )
    order_rows = (
        orders.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("order_id"))
        .agg(
            F.first("site_name", ignorenulls=True).alias("site_name"),
            F.first("requested_shipping_class", ignorenulls=True).alias("requested_shipping_class"),
            F.first("payment_method", ignorenulls=True).alias("payment_method"),
            F.max("total_price").alias("total_price"),
            F.max((~F.lower("shipping_country").isin(*cfg.domestic_countries)).cast("int")).alias("international"),
            F.max(contains_any("shipping_address_line1", cfg.po_box_markers).cast("int")).alias("po_box"),
        )
    )
    joined = shipments.join(order_rows, "order_id", "left")
    return joined.select(
        "order_id", "first_created", "failed", "first_tracked", F.col("_first.failed").alias("failed_at_once"),
        *[F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("unknown")).alias(c)
          for c in CATEGORICAL[:3]],
        F.col("_first.center").alias("first_center"),
        F.coalesce(F.col("total_price").cast("double"), F.lit(0.0)).alias("total_price_filled"),
        F.coalesce(F.col("international"), F.lit(0)).cast("double").alias("international"),
        F.coalesce(F.col("po_box"), F.lit(0)).cast("double").alias("po_box"),
        F.coalesce(F.hour("first_created"), F.lit(0)).cast("double").alias("first_hour"),
        F.coalesce(F.dayofweek("first_created"), F.lit(0)).cast("double").alias("first_weekday"),
    )


def risk_pipeline(label: str, more: Sequence[str] = ()) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + [*NUMERIC, *more],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(train: DataFrame, score: DataFrame, label: str, out: str, more: Sequence[str] = ()) -> DataFrame:
    """``score`` rows with the learned chance ``out``.

    If all past orders ended alike, that is the chance; without any past order there is nothing
    to go by and no row is returned.
    """
    train = train.withColumn(label, F.col(label).cast("double"))
    rate = train.agg(F.avg(label)).first()[0]
    columns = ["order_id", F.to_date("first_created").alias("created_date_utc_min")]
    if rate in (None, 0.0, 1.0):
        return score.where(F.lit(rate is not None)).select(*columns, F.lit(rate).cast("double").alias(out))
    return risk_pipeline(label, more).fit(train).transform(score).select(*columns, vector_to_array("probability")[1].alias(out))


def held_out_auc(data: DataFrame, label: str, seed: int = 11) -> float:
    """Area under ROC of the pipeline on a 30% held-out split of ``data``."""
    data = data.withColumn(label, F.col(label).cast("double"))
    train, test = data.randomSplit([0.7, 0.3], seed=seed)
    predictions = risk_pipeline(label).fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(predictions)


def _settled(features: DataFrame, cfg: Config) -> Column:
    return F.to_date("first_created") < F.lit(cfg.lookback_start)


def failure_risk(clean: DataFrame, orders: DataFrame, cfg: Config) -> DataFrame:
    """Chance of a failed fulfilment for recent orders that have not failed yet."""
    features = order_features(clean, orders, cfg)
    later = _settled(features, cfg) & ~F.col("failed_at_once")
    train = features.where(later).withColumn("label", F.col("failed").cast("int"))
    open_orders = features.where(~_settled(features, cfg) & ~F.col("failed"))
    return train_and_score(train, open_orders, "label", "failure_risk")


def _untracked_after(days: Column) -> Column:
    """Whether no row with a tracking number was created within some days of an order's first row."""
    return F.col("first_tracked").isNull() | (F.col("first_tracked") > F.col("first_created") + F.make_interval(days=days))


def waiting_orders(features: DataFrame, cfg: Config) -> DataFrame:
    """Past orders as they looked while they waited: a row for each day of the grace on which they were untracked.

    ``age`` is the number of full days since the first row, ``label`` whether the order was
    still untracked at the end of its grace.
    """
    days = features.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(cfg.shipwarning_days - 1, 0)))))
    waiting = days.where(_untracked_after(F.col("age")))
    return waiting.withColumn("label", _untracked_after(F.lit(cfg.shipwarning_days)).cast("int"))


def unshipped_risk(clean: DataFrame, orders: DataFrame, cfg: Config) -> DataFrame:
    """Chance that a recent untracked order is still untracked ``shipwarning_days`` days after its first row.

    An order is compared with past ones that were untracked at the same age: most orders get
    their tracking number at once and say nothing about those that wait. Orders whose grace has
    already ended have chance 1.
    """
    features = order_features(clean, orders, cfg)
    train = waiting_orders(features.where(_settled(features, cfg)), cfg)
    recent = F.to_date("first_created") > F.lit(cfg.as_of - dt.timedelta(days=cfg.shipwarning_days + 3))
    age = F.floor(F.timestamp_diff("HOUR", F.col("first_created"), F.lit(cfg.as_of).cast("timestamp_ntz")) / 24).cast("int")
    open_orders = features.where(recent & F.col("first_tracked").isNull()).withColumn("age", F.greatest(age, F.lit(0)))
    ended = F.col("age") >= cfg.shipwarning_days
    scored = train_and_score(train, open_orders.where(~ended), "label", "unshipped_risk", ["age"])
    late = open_orders.where(ended).select("order_id", F.to_date("first_created").alias("created_date_utc_min"), F.lit(1.0).alias("unshipped_risk"))
    return scored.unionByName(late)
