"""Days on which a distribution center failed far more shipments than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def failure_spikes(clean: DataFrame, failure_marker: str = "fail", days: int = 28) -> DataFrame:
    """(dc, day, shipment_rows, failed_rows, baseline_rate) of each center's days beyond three standard errors.

    The baseline is the failed share of the center's rows on the ``days`` days before; a day
    without any is never reported. Rows are first counted by center and day, so the window
    holds one row for each day. The comparison uses whole numbers, so rounding can't decide.
    """
    failed = F.coalesce(F.lower("external_fulfillment_status").contains(failure_marker), F.lit(False))
    daily = (
        clean.where(F.col("created_date_utc").isNotNull())
        .groupBy("dc", F.to_date("created_date_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("shipment_rows"), F.count_if(failed).alias("failed_rows"))
    )
    before = Window.partitionBy("dc").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    n, f, all_rows, all_failed = (F.col(c).cast("decimal(19,0)") for c in ("shipment_rows", "failed_rows", "_rows", "_failed"))
    excess = f * all_rows - all_failed * n
    return (
        daily.withColumn("_rows", F.sum("shipment_rows").over(before))
        .withColumn("_failed", F.sum("failed_rows").over(before))
        .where((excess > 0) & (excess * excess > 9 * n * all_failed * (all_rows - all_failed)))
        .select("dc", "day", "shipment_rows", "failed_rows", (F.col("_failed") / F.col("_rows")).alias("baseline_rate"))
    )
