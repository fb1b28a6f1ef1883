"""Inputs, parameters and storage locations of one job run over a data folder.

A data folder holds the three inputs as Parquet: ``fulfillments.parquet`` (the shipment
feed), ``shop_orders.parquet`` (the order feed) and ``order_snapshot.parquet`` (the
per-order snapshot the previous run saved). Jobs write their tables below a run folder
inside the shared folder named by ``spark.checkpoint.dir`` (falling back to the SQL
warehouse folder), never on a machine-local path.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.operators.clean import clean_fulfillments, clean_orders
from parcelwatch.sources import LoadLosses, SnapshotStore, TableSink, read_fulfillments, read_orders

FULFILLMENTS_FILE = "fulfillments.parquet"
ORDERS_FILE = "shop_orders.parquet"
SNAPSHOT_FILE = "order_snapshot.parquet"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir`` if set.

    Without it the SQL warehouse folder is used, unless that is a local path on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # a session without a local SparkContext (Spark Connect)
            folder = None
    if not folder:
        master = spark.conf.get("spark.master", "")
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if not re.fullmatch(r"local(\[.*\])?", master) and re.match(r"(file:)?/", folder):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                             f"{folder} is local to each machine")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    stamp = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/parcelwatch/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def feed_run_day(fulfillments: DataFrame) -> dt.date:
    """The run day that follows the newest change in a shipment feed.

    A feed exported at the end of a day is processed on the next day; that day is the
    ``as_of`` of the rules when no explicit day is given.
    """
    newest = fulfillments.agg(F.max("updated_date_utc").alias("newest")).first().newest
    if newest is None:
        raise ValueError("the shipment feed has no updated_date_utc value to date the run")
    return newest.date() + dt.timedelta(days=1)


class JobContext:
    """Lazily opened inputs and outputs of one run over ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        cfg: Config | None = None,
        run_folder: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.job = job
        self._cfg = cfg
        self.losses = {"fulfillments": LoadLosses(), "shop_orders": LoadLosses()}
        self._run_folder = run_folder

    def _loaded(self, read: Callable[..., DataFrame], feed: str, file: str) -> DataFrame:
        """A feed in its declared columns; one that needs converting is written once, so that each lost value counts once."""
        rows = read(self.spark, f"{self.data_dir}/{file}", self.losses[feed])
        return self.scratch.materialize(feed, rows) if self.losses[feed] else rows

    @cached_property
    def fulfillments(self) -> DataFrame:
        return self._loaded(read_fulfillments, "fulfillments", FULFILLMENTS_FILE)

    @cached_property
    def orders(self) -> DataFrame:
        return self._loaded(read_orders, "shop_orders", ORDERS_FILE)

    @cached_property
    def cfg(self) -> Config:
        return self._cfg or Config(as_of=feed_run_day(self.fulfillments))

    @cached_property
    def clean(self) -> DataFrame:
        return clean_fulfillments(self.fulfillments, self.cfg.center_names, self.cfg.canceled_status)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.orders)

    @cached_property
    def run_folder(self) -> str:
        return self._run_folder or new_run_folder(self.spark, self.job)

    @cached_property
    def tables(self) -> TableSink:
        """Published output tables of the run."""
        return TableSink(self.spark, f"{self.run_folder}/tables")

    @cached_property
    def scratch(self) -> TableSink:
        """Intermediate tables that cut lineage and pin one view of the input."""
        return TableSink(self.spark, f"{self.run_folder}/scratch")

    def load_losses(self) -> DataFrame:
        """(feed, column_name, unreadable_values) of the columns that arrived in another type than declared.

        The counts come from the jobs that loaded the feeds.
        """
        rows = [(feed, name, n) for feed, losses in self.losses.items() if losses for name, n in losses.counts().items()]
        return self.spark.createDataFrame(rows, "feed string, column_name string, unreadable_values long")

    def snapshot_store(self, seeded: bool = True) -> SnapshotStore:
        """Versioned snapshots of this run; the data folder's snapshot is version 0."""
        seed = f"{self.data_dir}/{SNAPSHOT_FILE}" if seeded else None
        return SnapshotStore(self.spark, f"{self.run_folder}/snapshots", seed=seed)
