"""Input audits: duplicates, grain checks, unknown codes and unreadable values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelwatch import schemas
from parcelwatch.functions import is_readable_ship_date
from parcelwatch.operators.rollup import leading_lists
from parcelwatch.sources.feeds import delivered_and_loaded


def _reasons(*checks: tuple[str, Column]) -> Column:
    """Sorted array of the names whose check is true (NULL checks count as false)."""
    flagged = F.array(*[F.when(check, F.lit(name)) for name, check in checks])
    return F.array_sort(F.filter(flagged, lambda r: r.isNotNull()))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row, with their row count ``n``.

    NULL groups like a value. Partial aggregation collapses each key before the shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def duplicate_fulfillments(raw: DataFrame) -> DataFrame:
    """(order_id, tracking_number) pairs repeated in the raw shipment feed."""
    return duplicate_groups(raw, ["order_id", "tracking_number"])


def duplicate_orders(raw: DataFrame) -> DataFrame:
    """Order ids that appear more than once in the raw order feed."""
    return duplicate_groups(raw, ["id"])


def rollup_grain_check(rollup: DataFrame) -> DataFrame:
    """One row: roll-up rows, distinct order ids (NULL counted once) and whether they agree."""
    return rollup.agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        (F.count_distinct("order_id") + F.max(F.col("order_id").isNull().cast("bigint")))
        .alias("distinct_order_ids"),
    ).select(
        F.col("rollup_rows"),
        F.coalesce(F.col("distinct_order_ids"), F.lit(0).cast("bigint")).alias("distinct_order_ids"),
        (F.col("rollup_rows") == F.coalesce(F.col("distinct_order_ids"), F.lit(0))).alias(
            "one_row_per_order"
        ),
    )


def distinct_dc_lists(rollup: DataFrame) -> DataFrame:
    """Distinct center-name lists in ascending code-point order."""
    return rollup.select("dc_list").distinct().orderBy("dc_list")


def latest_first(df: DataFrame, key: str) -> DataFrame:
    """All rows, ``key`` descending with NULL last (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).desc_nulls_last())


def unknown_center_ids(clean: DataFrame) -> DataFrame:
    """Center codes, exactly as stored, that map to no center name."""
    return (
        clean.where(F.col("dc").isNull())
        .groupBy("distribution_center_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
    )


def shipping_country_spellings(orders: DataFrame, domestic: Sequence[str]) -> DataFrame:
    """Every stored country text with its row count and the international rule's verdict."""
    return (
        orders.groupBy("shipping_country")
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .withColumn("international", ~F.lower("shipping_country").isin(*domestic))
    )


def invalid_shipped_dates(raw: DataFrame) -> DataFrame:
    """Ship-date texts that are not readable dates, with their row counts."""
    return (
        raw.where(F.col("shipped_date_utc").isNotNull() & ~is_readable_ship_date("shipped_date_utc"))
        .groupBy("shipped_date_utc")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equal to NULL)."""
    return raw.dropDuplicates()


def orders_without_shipments(orders: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Order ids with no clean shipment row, and how many raw shipment rows they have."""
    ids = orders.where(F.col("id").isNotNull()).select("id").distinct()
    seen = clean.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id")).distinct()
    unseen = ids.join(seen, "id", "left_anti")
    raw_counts = (
        raw.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("raw_shipment_rows"))
    )
    return unseen.join(raw_counts, "id", "left").select(
        "id", F.coalesce("raw_shipment_rows", F.lit(0).cast("bigint")).alias("raw_shipment_rows")
    )


def orphan_fulfillments(clean: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipped order ids with no order row: clean row count and earliest creation time."""
    per_order = (
        clean.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("shipment_rows"), F.min("created_date_utc").alias("first_created"))
    )
    known = orders.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id")).distinct()
    return per_order.join(known, "order_id", "left_anti")


def truncation_risk(clean: DataFrame, widths: dict[str, int], failure_marker: str,
                    watched_marker: str) -> DataFrame:
    """Orders whose full lists exceed the legacy widths, and whether a cut hides a marker.

    A joined list's length is the sum of its values' lengths plus the separators, so the
    lengths come from one combinable aggregation. Only the part of a list that a cut leaves
    needs the row order; it is built from an order's first rows, for orders whose cut could
    hide a failure or the watched center.
    """
    name_of = {source: name for name, source in schemas.LIST_SOURCES}
    fields = list(name_of)
    efs, dc = "external_fulfillment_status", "dc"
    stats = clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.char_length(F.coalesce(F.col(f), F.lit("")))).alias(f"_len_{f}") for f in fields],
        F.max(F.coalesce(F.lower(efs).contains(failure_marker), F.lit(False))).alias("_any_fail"),
        F.max(F.coalesce(F.lower(dc).contains(watched_marker), F.lit(False))).alias("_any_watched"),
    )
    over = {f: (F.col(f"_len_{f}") + F.col("_rows") - 1) > F.lit(widths[name_of[f]]) for f in fields}
    flagged = (
        stats.select("*", _reasons(*[(name_of[f], over[f]) for f in fields]).alias("cut_lists"))
        .where(F.size("cut_lists") > 0)
        .select(
            "order_id", "cut_lists",
            (over[efs] & F.col("_any_fail")).alias("_fail_at_risk"),
            (over[dc] & F.col("_any_watched")).alias("_watched_at_risk"),
        )
    )
    at_risk = flagged.where(F.col("_fail_at_risk") | F.col("_watched_at_risk")).select(
        F.col("order_id").alias("_key")
    )
    rows = clean.join(at_risk, clean["order_id"].eqNullSafe(at_risk["_key"]), "left_semi")
    prefixes = leading_lists(rows, [efs, dc], max(widths[name_of[efs]], widths[name_of[dc]])).select(
        F.col("order_id").alias("_key"),
        F.lower(F.substring(efs, 1, widths[name_of[efs]])).contains(failure_marker).alias("_fail_shown"),
        F.lower(F.substring(dc, 1, widths[name_of[dc]])).contains(watched_marker).alias("_watched_shown"),
    )
    joined = flagged.join(prefixes, flagged["order_id"].eqNullSafe(prefixes["_key"]), "left")
    return joined.select(
        "order_id",
        "cut_lists",
        (F.col("_fail_at_risk") & ~F.coalesce(F.col("_fail_shown"), F.lit(True))).alias("hides_fail"),
        (F.col("_watched_at_risk") & ~F.coalesce(F.col("_watched_shown"), F.lit(True))).alias("hides_soss"),
    )


def validate_fulfillments(raw: DataFrame) -> DataFrame:
    """Every raw shipment row with its sorted ``reasons`` and ``valid``.

    Exact copies are found by grouping on all ten columns (partial aggregation keeps a
    heavily repeated row cheap); of k identical rows, k-1 carry 'repeated_row'.
    """
    cols = schemas.FULFILLMENTS.fieldNames()
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    reasons = _reasons(
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_created", F.col("created_date_utc").isNull()),
        ("updated_before_created", F.col("updated_date_utc") < F.col("created_date_utc")),
        ("repeated_row", F.col("_copy") > 1),
    )
    return rows.select(*cols, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def validate_orders(orders: DataFrame) -> DataFrame:
    """Every raw order row with its sorted ``reasons`` and ``valid``.

    Only the ids held by more than one row are joined back. That side is usually small,
    so adaptive execution can broadcast it after measuring it and the wide order rows are
    not shuffled; when it is large the join stays a sort-merge join. Rows with a NULL id
    never match, so they do not meet in one join partition.
    """
    repeated = (
        orders.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("_key", F.lit(True).alias("_repeated"))
    )
    rows = orders.join(repeated, orders["id"] == repeated["_key"], "left")
    reasons = _reasons(
        ("missing_id", F.col("id").isNull()),
        ("repeated_id", F.coalesce(F.col("_repeated"), F.lit(False))),
        ("negative_total", F.col("total_price") < 0),
        ("missing_country",
         F.col("shipping_country").isNull() | (F.trim(F.col("shipping_country")) == "")),
    )
    return rows.select(*orders.columns, reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def buyer_concentration(orders: DataFrame) -> DataFrame:
    """Per buyer account: distinct orders, order rows and exact order value.

    Combinable aggregates only, so one account holding a large share of all orders is
    reduced map-side before the shuffle.
    """
    return orders.groupBy("buyer_user_id").agg(
        F.count_distinct("id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)").alias("total_value"),
    )


def load_report(delivered: Sequence[DataFrame], schema: StructType, feed: str) -> DataFrame:
    """Rows, missing, unreadable and blank values for each declared column of a feed, in one pass over its files."""
    def counts(part: DataFrame) -> DataFrame:
        values = delivered_and_loaded(part, schema)
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(given.isNull()).alias("null_values"),
                F.count_if(given.isNotNull() & read.isNull()).alias("unreadable_values"),
                F.count_if(F.trim(read) == "" if isinstance(f.dataType, StringType) else F.lit(False)).alias("blank_values"),
            )
            for f, (given, read) in zip(schema.fields, values.values())
        ]
        return part.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    names = ["row_count", "null_values", "unreadable_values", "blank_values"]
    whole = reduce(DataFrame.unionByName, map(counts, delivered))
    return whole.groupBy(F.lit(feed).alias("feed"), "column_name").agg(*(F.sum(n).alias(n) for n in names))
