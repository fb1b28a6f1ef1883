"""Versioned tables: write-once attempt folders and a log of commit records.

Each save writes its rows into a new attempt folder of the version and then appends a
commit record naming that folder. Readers only see committed attempts, so a
half-written version is never read, a job never overwrites the version it reads, and
nothing that an earlier run wrote is ever deleted: an interrupted attempt simply stays
uncommitted. Saving a version that is already committed is refused, which makes a
replayed save (for example a repeated streaming micro-batch) detectable. An optional
seed table stands for version 0.

Tables that append a small version for each batch are folded from time to time: one attempt takes
the place of all versions so far, from the moment its commit record appears.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from parcelwatch import schemas
from parcelwatch.sources.feeds import conform

_COMMITS = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
        # Whether the attempt also stands for all earlier versions; absent in records of plain saves.
        StructField("folded", BooleanType()),
    ]
)


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def commit_records(spark: SparkSession, records: Sequence[Mapping[str, object]], layout: StructType) -> DataFrame:
    """Rows of a commit log, stamped with the present time; built from literals, so no Python worker starts."""
    stamped = [{"committed_at": dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" "), **record} for record in records]
    rows = [F.struct(*(F.lit(r.get(f.name)).cast(f.dataType).alias(f.name) for f in layout.fields)) for r in stamped]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def newest_rows(rows: DataFrame, schema: StructType, *keys: str) -> DataFrame:
    """The row of the highest ``version`` for each key."""
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "version").alias("row")).select("row.*")


class SnapshotExistsError(RuntimeError):
    """Raised when a version that is already committed would be written again."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._seed = seed

    @cached_property
    def seed(self) -> str | None:
        """The seed's path, or None if there is no such table yet."""
        if self._seed is None or if_present(lambda: self.spark.read.parquet(self._seed)) is None:
            return None
        return self._seed

    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def new_attempt_path(self, version: int) -> str:
        return f"{self.root}/version={version}/attempt={uuid.uuid4().hex}"

    def commit_log(self) -> DataFrame | None:
        """The commit records (version, path, committed_at), or None before the first commit."""
        return if_present(lambda: self.spark.read.schema(_COMMITS).parquet(self._commit_path))

    def latest_version(self) -> int | None:
        """Highest committed version; the seed counts as version 0."""
        log = self.commit_log()
        latest = log.agg(F.max("version").alias("v")).first().v if log is not None else None
        if latest is None and self.seed is not None:
            return 0
        return latest

    def next_version(self) -> int:
        latest = self.latest_version()
        return 1 if latest is None else latest + 1

    def is_committed(self, version: int) -> bool:
        if version == 0 and self.seed is not None:
            return True
        log = self.commit_log()
        return log is not None and log.where(F.col("version") == version).limit(1).count() > 0

    def committed_versions(self) -> list[int]:
        """All committed versions, ascending (one small value per version)."""
        log = self.commit_log()
        versions = {r.version for r in log.select("version").collect()} if log is not None else set()
        return sorted(versions | ({0} if self.seed is not None else set()))

    def version_path(self, version: int) -> str:
        """Folder of a committed version (the first commit of it, should there be two)."""
        if version == 0 and self.seed is not None:
            return self.seed
        log = self.commit_log()
        first = None
        if log is not None:
            own = log.where((F.col("version") == version) & F.col("folded").isNull())
            first = own.orderBy("committed_at").select("path").first()
        if first is None:
            raise KeyError(f"version {version} of {self.root} is not committed")
        return first.path

    def _read_path(self, path: str, stored: StructType | None = None) -> DataFrame:
        """Rows of a folder; ``stored`` is their layout where it is known, which saves looking it up."""
        reader = self.spark.read if stored is None else self.spark.read.schema(stored)
        df = reader.parquet(path)
        return conform(df, self.schema) if self.schema is not None else df

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest committed), or an empty table."""
        if version is None:
            version = self.latest_version()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version in {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self._read_path(self.version_path(version))

    def current_attempts(self) -> dict[str, int]:
        """Folders that make up the whole table, with their versions: the last fold and what came after it."""
        log = self.commit_log()
        if log is None:
            return {}
        fold = log.where("folded").orderBy(F.desc("version"), "committed_at").select("version", "path").first()
        later = log.where(F.col("folded").isNull() & (F.col("version") > (fold.version if fold else -1)))
        rows = later.groupBy("version").agg(F.min_by("path", "committed_at").alias("path")).collect()
        return ({fold.path: fold.version} if fold else {}) | {r.path: r.version for r in rows}

    def _rows_of(self, attempts: Mapping[str, int]) -> DataFrame:
        layout = StructType([*self.schema.fields, StructField("version", LongType()), StructField("attempt", StringType())])
        if not attempts:
            return self.spark.createDataFrame([], layout).drop("attempt")
        return self.spark.read.schema(layout).option("basePath", self.root).parquet(*attempts).drop("attempt")

    def read_all(self) -> DataFrame:
        """The rows of all committed versions with their ``version``, for tables that append changes.

        Rows that were folded carry the version of the fold. The driver looks at one path for
        each version since the last fold.
        """
        return self._rows_of(self.current_attempts())

    def fold(self, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Let one attempt take the place of all versions so far; tells whether there was anything to fold.

        ``merge`` reduces the rows of ``read_all`` without changing what readers make of them.
        Readers switch with the commit record, so a stop before it changes nothing, and versions
        committed meanwhile stay as they are. Replaced folders are kept for readers that
        started earlier; ``replaced_attempts`` names them for the storage's own clean-up.
        """
        attempts = self.current_attempts()
        if len(attempts) < 2:
            return False
        version = max(attempts.values())
        path, _ = self.stage(merge(self._rows_of(attempts)), version, check=False)
        self.commit(version, path, folded=True)
        return True

    def replaced_attempts(self) -> DataFrame:
        """(version, path) of committed folders that new readers no longer use."""
        log = self.commit_log()
        if log is None:
            return self.spark.createDataFrame([], "version long, path string")
        return log.where(~F.col("path").isin(list(self.current_attempts()))).select("version", "path")

    def read_newest(self, *keys: str) -> DataFrame:
        """The newest row of each key over all committed versions."""
        return newest_rows(self.read_all(), self.schema, *keys)

    def stage(self, df: DataFrame, version: int, check: bool = True) -> tuple[str, DataFrame]:
        """Write ``df`` into a new attempt folder of ``version`` without committing it.

        Returns the folder and its rows read back. Readers keep seeing the previous
        version until ``commit``.
        """
        if check and self.is_committed(version):
            raise SnapshotExistsError(f"version {version} of {self.root} is already committed")
        path = self.new_attempt_path(version)
        out = df.select(*self.schema.fieldNames()) if self.schema is not None else df
        self._write(out, path)
        return path, self._read_path(path, out.schema)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("errorifexists").parquet(path)

    def commit(self, version: int, path: str, folded: bool = False) -> None:
        """Mark a staged attempt as the content of ``version``, and of all earlier ones if ``folded``."""
        record = commit_records(self.spark, [{"version": version, "path": path, "folded": folded or None}], _COMMITS)
        record.write.mode("append").parquet(self._commit_path)

    def save(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: next after the latest) and commit it."""
        return self.save_and_read(df, version)[0]

    def save_and_read(self, df: DataFrame, version: int | None = None) -> tuple[int, DataFrame]:
        """As ``save``, also returning the committed rows read back."""
        if version is None:
            path, rows = self.stage(df, version := self.next_version(), check=False)
        else:
            path, rows = self.stage(df, version)
        self.commit(version, path)
        return version, rows


class SnapshotStore(VersionedTable):
    """The per-order snapshot shared between runs of the alert job.

    Versions are stored in buckets of the order id, as many as the session has shuffle
    partitions. A run with the same setting joins them with its roll-up without moving the
    saved rows. The session's catalog gets a table ``order_snapshot_...`` for each version read,
    since only catalog tables can have buckets; its files stay in the store's folder.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        super().__init__(spark, root, schemas.ROLLUP, seed)

    def new_attempt_path(self, version: int) -> str:
        buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        return f"{self.root}/version={version}/buckets={buckets}/attempt={uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, path: str) -> None:
        table, buckets = self._bucketed(path)
        writer = rows.write.mode("errorifexists").format("parquet").option("path", path)
        writer.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(table)

    def _read_path(self, path: str, stored: StructType | None = None) -> DataFrame:
        found = self._bucketed(path)
        if found is None:
            return super()._read_path(path, stored)
        table, buckets = found
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) "
                f"INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return self.spark.table(table)

    @staticmethod
    def _bucketed(path: str) -> tuple[str, int] | None:
        """Catalog table and number of buckets of a version's folder; None for a seed."""
        found = re.search(r"/buckets=(\d+)/attempt=(\w+)$", path)
        return (f"order_snapshot_{found[2]}", int(found[1])) if found else None

    def read_for_comparison(self, version: int | None = None) -> DataFrame:
        """The key and the three saved values that the comparison reads."""
        return self.read(version).select(*schemas.SNAPSHOT_READ.fieldNames())

    def bootstrap(self, rollup: DataFrame) -> int:
        """Save the first version; refuse if any version exists."""
        if self.latest_version() is not None:
            raise SnapshotExistsError("a snapshot version already exists; bootstrap refused")
        return self.save(rollup, version=1)
