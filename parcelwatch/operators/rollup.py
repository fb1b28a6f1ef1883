"""Per-order roll-up of clean shipment rows.

Every list of an order follows one row order: ``created_date_utc`` ascending with NULL
first, then the tracking number, delivery status, carrier, fulfilment status and center
name, each with NULL read as '' and compared by code point. The order depends only on
row content, so results do not depend on partitioning or arrival order.

Skew: one order may hold a large share of all rows, even within one hour. Rows are therefore
range-partitioned by order and row order before they are grouped, so the rows of a large
order are sorted by as many tasks as they fill. The task that joins an order's lists receives
sorted runs and only puts them one after the other. There is no threshold between small and
large orders. The result is partitioned by order id, so joins on it don't move it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch import schemas
from parcelwatch.config import Config
from parcelwatch.functions import collapse_empty_slots, contains_text, strip_leading_separator

# Shipment fields in the order they break ties after the creation time.
ROW_ORDER_FIELDS = (
    "tracking_number",
    "delivery_status",
    "shipping_carrier",
    "external_fulfillment_status",
    "dc",
)


def _field_of(array: str, field: str) -> Column:
    """The ``field`` of every struct in ``array``, as an array."""
    return F.transform(array, lambda item: item[field])


def _join(values: Column, skip_nulls: bool) -> Column:
    joined = F.array_join(values, ",")
    if skip_nulls:
        # A list with no value at all is NULL rather than ''.
        return F.when(F.exists(values, lambda v: v.isNotNull()), joined)
    return joined


def _with_entry(rows: DataFrame, flagged: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Rows with an ``entry`` that sorts in row order; ``flagged`` fields keep apart NULL and '', ``carried`` columns come last."""
    entry = F.struct(
        F.col("created_date_utc").alias("created"),
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in ROW_ORDER_FIELDS],
        *[F.col(f).isNull().alias(f"no_{f}") for f in flagged],
        *carried,
    )
    return rows.select("order_id", "created_date_utc", "tracking_number", entry.alias("entry"))


def _collect_entries(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("created_date_utc").alias("first_created"),
        F.count("tracking_number").alias("tracked"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )


def _joined_entries(fields: Sequence[str], skip_nulls: bool) -> list[Column]:
    """One joined list per field from the sorted ``entries``."""
    def values(field: str) -> Column:
        if skip_nulls:
            return F.transform("entries", lambda e: F.when(~e[f"no_{field}"], e[field]))
        return _field_of("entries", field)

    return [_join(values(f), skip_nulls).alias(f) for f in fields]


def _join_chunks(chunks: DataFrame, fields: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Lists per order from one row of sorted ``entries`` for each (order, ``chunk``), in chunk order."""
    return (
        chunks.select("order_id", "first_created", "tracked", F.struct("chunk", *_joined_entries(fields, skip_nulls)).alias("piece"))
        .groupBy("order_id")
        .agg(
            F.min("first_created").alias("first_created"),
            F.sum("tracked").cast("bigint").alias("tracked"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
        .select(
            "order_id",
            "first_created",
            "tracked",
            *[_join(_field_of("pieces", f), skip_nulls).alias(f) for f in fields],
        )
    )


def in_row_order(rows: DataFrame, flagged: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Rows with their ``entry``, sorted by order and row order across tasks; an order may span several of them."""
    return _with_entry(rows, flagged, carried).orderBy("order_id", "entry")


def ordered_lists(rows: DataFrame, fields: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Per ``order_id``: earliest creation time, tracking-number count and joined lists.

    Returns ``order_id``, ``first_created``, ``tracked`` and one column per name in
    ``fields``, holding that field's values joined with ','. With ``skip_nulls`` NULL
    values leave no slot; otherwise a NULL leaves an empty slot.
    """
    entries = _collect_entries(in_row_order(rows, fields if skip_nulls else []), ["order_id"])
    return entries.select("order_id", "first_created", "tracked", *_joined_entries(fields, skip_nulls))


def leading_lists(rows: DataFrame, fields: Sequence[str], characters: int) -> DataFrame:
    """Per ``order_id``: joined lists that agree with the complete ones in their first ``characters``.

    Every value after the first adds a comma, so one row more than that covers them. Tasks
    drop an order's later rows before the shuffle.
    """
    in_order = Window.partitionBy("order_id").orderBy(
        F.col("created_date_utc").asc_nulls_first(), *[F.coalesce(F.col(f), F.lit("")) for f in ROW_ORDER_FIELDS]
    )
    first = rows.withColumn("_place", F.row_number().over(in_order)).where(F.col("_place") <= characters + 1)
    return _collect_entries(_with_entry(first), ["order_id"]).select("order_id", *_joined_entries(fields, skip_nulls=False))


def _rollup_columns(lists: DataFrame, collapse: bool = False, widths: Mapping[str, int] | None = None) -> DataFrame:
    """The eight roll-up columns from an order's joined lists."""
    widths = widths or {}

    def finish(list_name: str, source: str) -> Column:
        c = F.col(source)
        if list_name in widths:
            c = F.substring(c, 1, widths[list_name])
        if list_name == "tracking_number_list":
            if collapse:
                c = collapse_empty_slots(c)
            c = strip_leading_separator(c)
        return c.alias(list_name)

    return lists.select(
        "order_id",
        F.col("first_created").cast("date").alias("created_date_utc_min"),
        finish("tracking_number_list", "tracking_number"),
        F.col("tracked").alias("tracking_number_count"),
        *[finish(name, source) for name, source in schemas.LIST_SOURCES[1:]],
    )


def rollup_orders(clean: DataFrame, collapse: bool = False, widths: Mapping[str, int] | None = None) -> DataFrame:
    """One row per ``order_id`` (NULL is one key) with the eight roll-up columns.

    ``tracked`` counts non-NULL tracking numbers, '' and repeats included. The tracking
    list loses one leading comma at the end. ``collapse`` first replaces ',,' by ','
    twice (the earlier job's form); ``widths`` first cuts lists to legacy widths, in
    characters, while counts and dates still use every row.
    """
    fields = [source for _, source in schemas.LIST_SOURCES]
    return _rollup_columns(ordered_lists(clean, fields), collapse, widths)


def dated_entries(clean: DataFrame) -> DataFrame:
    """Per ``order_id``: its rows in row order, each with the time of its last change.

    Written once, they give ``rollup_before`` of any number of days without sorting or moving a row again.
    """
    return _collect_entries(in_row_order(clean, ["tracking_number"], ["updated_date_utc"]), ["order_id"]).select("order_id", "entries")


def rollup_before(dated: DataFrame, day: dt.date) -> DataFrame:
    """The result of ``rollup_orders`` from the clean rows that changed before ``day``, given the ``dated_entries`` of all."""
    start = F.lit(day).cast("timestamp_ntz")
    known = dated.select("order_id", F.filter("entries", lambda e: e["updated_date_utc"] < start).alias("entries")).where(F.size("entries") > 0)
    fields = [source for _, source in schemas.LIST_SOURCES]
    return _rollup_columns(known.select(
        "order_id",
        F.array_min(_field_of("entries", "created")).alias("first_created"),
        F.size(F.filter("entries", lambda e: ~e["no_tracking_number"])).cast("bigint").alias("tracked"),
        *_joined_entries(fields, skip_nulls=False),
    ))


def order_pieces(clean: DataFrame) -> DataFrame:
    """One piece for each order and hour of creation: its rows in row order, earliest time and count.

    Pieces of rows that arrive later are appended to earlier ones; ``rollup_pieces`` puts
    them together.
    """
    hour = F.substring(F.col("created_date_utc").cast("string"), 1, len("yyyy-MM-dd HH"))
    return _collect_entries(_with_entry(clean).withColumn("chunk", hour), ["order_id", "chunk"])


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """One piece for each order and hour, however many there were."""
    return pieces.groupBy("order_id", "chunk").agg(
        F.min("first_created").alias("first_created"),
        F.sum("tracked").alias("tracked"),
        F.sort_array(F.flatten(F.collect_list("entries"))).alias("entries"),
    )


def rollup_pieces(pieces: DataFrame) -> DataFrame:
    """The result of ``rollup_orders`` from the pieces of all clean rows."""
    return _rollup_columns(_join_chunks(merge_pieces(pieces), [source for _, source in schemas.LIST_SOURCES]))


def rollup_flags(clean: DataFrame, cfg: Config) -> DataFrame:
    """The roll-up as far as the alert rules look at it, without building any list.

    Columns are those of ``rollup_orders``; the status and center lists hold only the failure
    marker and the watched center's marker where some row of the order has them, and the
    other lists are NULL. Every value is a sum, minimum or maximum, so tasks combine an
    order's rows before the shuffle.
    """
    def marker(column: str, text: str) -> Column:
        return F.coalesce(F.max(F.when(contains_text(column, text), F.lit(text))), F.lit(""))

    flags = clean.groupBy("order_id").agg(
        F.min("created_date_utc").cast("date").alias("created_date_utc_min"),
        F.count("tracking_number").alias("tracking_number_count"),
        marker("external_fulfillment_status", cfg.failure_marker).alias("external_fulfillment_status_list"),
        marker("dc", cfg.watched_center_marker).alias("dc_list"),
    )
    return flags.select(*(
        F.col(f.name) if f.name in flags.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ROLLUP
    ))


def rollup_tracked(clean: DataFrame) -> DataFrame:
    """Per-order summary over rows that have a tracking number ('' counts as one).

    Lists skip NULL values; a list with no value is NULL. Orders without a tracked row
    are absent.
    """
    fields = ["tracking_number", "delivery_status", "shipping_carrier"]
    lists = ordered_lists(clean.where(F.col("tracking_number").isNotNull()), fields, skip_nulls=True)
    return lists.select(
        "order_id",
        F.col("tracked").alias("tracking_number_count"),
        F.col("tracking_number").alias("tracking_number_list"),
        F.col("delivery_status").alias("delivery_status_list"),
        F.col("shipping_carrier").alias("shipping_carrier_list"),
    )
