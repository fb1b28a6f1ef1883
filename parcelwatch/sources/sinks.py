"""Published tables: a publish replaces tables' content by committing new attempt folders."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from parcelwatch.sources.snapshots import commit_records, if_present

_COMMITS = StructType(
    [
        StructField("table", StringType(), False),
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)


class TableSink:
    """A folder of published tables sharing one commit log.

    ``publish_all`` writes each table into a fresh attempt folder (as concurrent Spark
    jobs) and then appends one commit record per table in a single write, so readers
    switch every table of the set to its new content at once. An empty result keeps its
    schema, and nothing written before is deleted. ``read`` gives a table's latest
    committed content.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def _latest(self) -> dict[str, tuple[int, str]]:
        """Latest committed (version, folder) per table name."""
        log = if_present(lambda: self.spark.read.schema(_COMMITS).parquet(self._commit_path))
        if log is None:
            return {}
        # One row per table name reaches the driver, however long the log grows.
        per_table = log.groupBy("table").agg(
            F.max("version").alias("version"), F.max_by("path", "version").alias("path")
        )
        return {r.table: (r.version, r.path) for r in per_table.collect()}

    def read(self, name: str) -> DataFrame:
        latest = self._latest()
        if name not in latest:
            raise FileNotFoundError(f"table {name} has no committed content in {self.root}")
        return self.spark.read.parquet(latest[name][1])

    def _stage(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once to a fresh folder and return it read back.

        Cuts lineage for the caller; no commit record, since only the returned frame
        refers to the folder.
        """
        return self.spark.read.schema(df.schema).parquet(self._stage(name, df))

    def materialize_buckets(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """As ``materialize``, in buckets of ``column``, as many as the session has shuffle partitions.

        Joins on that column with another table in such buckets don't move the rows. The
        session's catalog gets a table for them, since only catalog tables can have buckets.
        """
        buckets, attempt = int(self.spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex
        writer = df.write.mode("errorifexists").format("parquet").option("path", f"{self.root}/{name}/attempt={attempt}")
        writer.bucketBy(buckets, column).sortBy(column).saveAsTable(f"{name}_{attempt}")
        return self.spark.table(f"{name}_{attempt}")

    def stage_sorted(self, name: str, df: DataFrame, column: str) -> str:
        """Stage rows in files that hold ascending ranges of ``column``, each sorted.

        Spark looks at a table before it cuts the ranges, so ``df`` is written as it is first.
        """
        return self._stage(name, self.materialize(name, df).orderBy(column))

    def publish(self, name: str, df: DataFrame, sort_column: str | None = None) -> DataFrame:
        if sort_column is None:
            return self.publish_all({name: df})[name]
        return self._commit({name: (self.stage_sorted(name, df, sort_column), df.schema)})[name]

    def publish_all(self, tables: Mapping[str, DataFrame], parallelism: int = 8) -> dict[str, DataFrame]:
        """Publish several tables together; return them read back.

        Returns only when every table is written and committed, so a later step can rely
        on all of them.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self._stage, name, df) for name, df in tables.items()}
            staged = {name: future.result() for name, future in futures.items()}
        return self._commit({name: (path, tables[name].schema) for name, path in staged.items()})

    def publish_split(self, df: DataFrame, column: str, tables: Mapping[str, str], sort_columns: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
        """Publish the rows of ``df`` as one table for each value of ``column``, in a single write.

        ``tables`` maps values, as Spark names their folders, to table names. A value without
        rows gives an empty table of the same columns. Tables named in ``sort_columns`` are
        written again in the order of their column before all of them are committed.
        """
        path = f"{self.root}/_split/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        staged, rows = {}, df.drop(column)
        for value, name in tables.items():
            folder = f"{path}/{column}={value}"
            found = if_present(lambda folder=folder: self.spark.read.schema(rows.schema).parquet(folder))
            if found is not None and name in (sort_columns or {}):
                folder = self._stage(name, found.orderBy(sort_columns[name]))
            staged[name] = (folder if found is not None else self._stage(name, rows.where(F.lit(False))), rows.schema)
        return self._commit(staged)

    def _commit(self, staged: Mapping[str, tuple[str, StructType]]) -> dict[str, DataFrame]:
        """Commit folders, given with the layout of their rows, and return them read back."""
        latest = self._latest()
        records = [
            {"table": name, "version": latest.get(name, (0, ""))[0] + 1, "path": path} for name, (path, _) in staged.items()
        ]
        commit_records(self.spark, records, _COMMITS).write.mode("append").parquet(self._commit_path)
        return {name: self.spark.read.schema(layout).parquet(path) for name, (path, layout) in staged.items()}
