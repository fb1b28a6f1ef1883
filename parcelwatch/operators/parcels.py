"""Physical parcels behind shipment rows, and orders whose status contradicts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIPPED_CLAIMS = ("shipped", "partiallyshipped")
UNSHIPPED_CLAIM = "unshipped"


def parcel_register(clean: DataFrame) -> DataFrame:
    """One row per parcel number: its orders, carriers, first and last time, and latest delivery status.

    Several numbers may be pasted into one value, separated by commas. Among rows of the same
    latest change the status that sorts first counts. Tasks combine the rows of a parcel before
    the shuffle, so a number that is used as a placeholder on many rows does no harm.
    """
    numbers = F.array_distinct(F.transform(F.split("tracking_number", ","), lambda number: F.trim(number)))
    carrier = F.upper(F.trim("shipping_carrier"))
    named = clean.select(
        F.explode(numbers).alias("parcel_number"), "order_id", F.when(carrier != "", carrier).alias("carrier"),
        "created_date_utc", "updated_date_utc", "delivery_status",
    ).where("parcel_number <> ''")
    # The newest status per change time first, then the newest time: both are combinable.
    per_time = named.groupBy("parcel_number", "updated_date_utc").agg(
        F.collect_set("order_id").alias("order_ids"), F.collect_set("carrier").alias("carriers"),
        F.min("created_date_utc").alias("first_seen"), F.min("delivery_status").alias("status"),
    )
    return per_time.groupBy("parcel_number").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("order_ids")))).alias("order_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("carriers")))).alias("carriers"),
        F.min("first_seen").alias("first_seen"),
        F.max("updated_date_utc").alias("last_update"),
        F.max(F.struct("updated_date_utc", "status"))["status"].alias("delivery_status"),
    )


def status_contradictions(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, finding, tracking_number_count) of orders whose shop status contradicts their shipment rows.

    An order is ``shipped_without_tracking`` if all its rows claim a shipment but no tracking number
    exists, and ``tracked_but_unshipped`` if they all claim the opposite. Rows without a status
    claim nothing; orders with mixed or unknown claims have no finding. ``counts`` gives the
    number of tracking numbers per order.
    """
    claim = F.lower(F.trim("shipping_status"))
    claims = orders.where("id IS NOT NULL").groupBy("id").agg(
        F.bool_and(claim.isin(*SHIPPED_CLAIMS)).alias("shipped"), F.bool_and(claim == UNSHIPPED_CLAIM).alias("unshipped")
    )
    count = F.coalesce("order_tracking_count", F.lit(0).cast("bigint"))
    finding = F.when((count == 0) & F.col("shipped"), "shipped_without_tracking").when((count > 0) & F.col("unshipped"), "tracked_but_unshipped")
    judged = claims.join(counts, claims["id"] == counts["order_id"], "left")
    return judged.select("id", finding.alias("finding"), count.alias("tracking_number_count")).where("finding IS NOT NULL")
