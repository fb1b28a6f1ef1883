"""Reading the shipment and order feeds into their declared schemas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelwatch import schemas


class LoadLosses:
    """Counts of the values that a feed delivers but that can't be read as their declared type.

    Pass one to a reader; Spark fills in the numbers while the first job reads the feed, so they
    cost no scan of their own. That job should write the rows: one that sorts them looks at
    them twice and counts twice. Columns that arrive in their declared type lose nothing and are
    not watched.
    """

    def __init__(self) -> None:
        self._watched: list[Observation] = []

    def watch(self, df: DataFrame, lost: Mapping[str, Column]) -> DataFrame:
        """``df``, counting for each name the rows for which its condition holds."""
        if not lost:
            return df
        self._watched.append(Observation())
        return df.observe(self._watched[-1], *(F.count_if(condition).alias(name) for name, condition in lost.items()))

    def __bool__(self) -> bool:
        """Whether any column needs watching."""
        return bool(self._watched)

    def counts(self) -> dict[str, int]:
        """Lost values per watched column; waits for a job that reads the feed."""
        total: Counter[str] = Counter()
        for seen in self._watched:
            total.update(seen.get)
        return dict(total)


def delivered_and_loaded(df: DataFrame, schema: StructType) -> dict[str, tuple[Column, Column]]:
    """For each declared column: the value as delivered (NULL if the column is missing), and as its declared type."""
    present = {name.lower(): name for name in df.columns}
    values = {}
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            nothing = F.lit(None).cast(field.dataType)
            values[field.name] = (nothing, nothing)
        elif df.schema[source].dataType == field.dataType:
            value = F.col(source)
            values[field.name] = (value, value)
        else:
            values[field.name] = (F.col(source), F.col(source).try_cast(field.dataType))
    return values


def conform(
    df: DataFrame, schema: StructType, widths: Mapping[str, int] | None = None, losses: LoadLosses | None = None
) -> DataFrame:
    """Load ``df`` into ``schema`` by column name without failing on bad values.

    A value that cannot be read as its declared type becomes NULL and its row stays;
    a declared column missing from ``df`` is all NULL, and extra columns are dropped.
    ``widths`` optionally cuts named text columns to a number of characters, the way a
    fixed-width column would; by default nothing is cut. ``losses`` counts the values that
    become NULL.
    """
    values, widths = delivered_and_loaded(df, schema), widths or {}
    if losses is not None:
        df = losses.watch(df, {n: given.isNotNull() & read.isNull() for n, (given, read) in values.items() if given is not read})
    out: list[Column] = []
    for field in schema.fields:
        value = values[field.name][1]
        if field.name in widths and isinstance(field.dataType, StringType):
            value = F.substring(value, 1, widths[field.name])
        out.append(value.alias(field.name))
    return df.select(*out)


def files_by_layout(spark: SparkSession, files: Sequence[str], files_per_task: int = 100) -> list[list[str]]:
    """Parquet files grouped by the columns and types that they store.

    Tasks read the files' footers. Files on a storage that only Spark can open are looked up one
    by one instead.
    """

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = []
            for file in batch.column("file").to_pylist():
                try:
                    storage, path = fs.FileSystem.from_uri(file)
                except (pa.ArrowInvalid, OSError, ImportError):
                    layouts.append(None)
                    continue
                layouts.append(pq.read_schema(path, filesystem=storage).remove_metadata().to_string())
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(layouts, pa.string())], ["file", "layout"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files) // files_per_task + 1)
    found = listed.mapInArrow(look_up, "file string, layout string").groupBy("layout").agg(F.collect_list("file").alias("files")).collect()
    # Spark lists files as URIs but reads them by their plain names.
    groups = {r["layout"]: [unquote(f) for f in r["files"]] for r in found}
    for file in groups.pop(None, []):
        groups.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return list(groups.values())


def delivered_files(spark: SparkSession, path: str, schema: StructType) -> list[DataFrame]:
    """A feed's Parquet files as they are stored: one table, or one for each layout if files differ in a column's type."""
    try:
        return [spark.read.option("mergeSchema", True).parquet(path)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    layouts = files_by_layout(spark, spark.read.schema(schema).parquet(path).inputFiles())
    return [spark.read.parquet(*files) for files in layouts]


def read_feed(spark: SparkSession, path: str, schema: StructType, losses: LoadLosses | None = None) -> DataFrame:
    """Scan all Parquet files of a feed into ``schema``, whatever columns and types each file has.

    A column is NULL only for the rows of files that lack it.
    """
    parts = (conform(part, schema, losses=losses) for part in delivered_files(spark, path, schema))
    return reduce(DataFrame.unionByName, parts)


def read_fulfillments(spark: SparkSession, path: str, losses: LoadLosses | None = None) -> DataFrame:
    """Scan the shipment feed (Parquet) into its ten declared columns."""
    return read_feed(spark, path, schemas.FULFILLMENTS, losses)


def read_orders(spark: SparkSession, path: str, losses: LoadLosses | None = None) -> DataFrame:
    """Scan the order feed (Parquet) into its 46 declared columns."""
    return read_feed(spark, path, schemas.ORDERS, losses)


def read_snapshot_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan a saved per-order snapshot (Parquet) into the eight roll-up columns."""
    return conform(spark.read.parquet(path), schemas.ROLLUP)
