"""Alert rules: predicates over the snapshot comparison.

Each rule keeps every column of its input and is independent of the others. A predicate
that evaluates to NULL does not match. ``as_of`` is a literal, so date bounds fold to
constants and the weekday choice of the unshipped rule is made once per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.functions import contains_any, contains_text

def _count() -> Column:
    return F.col("tracking_number_count")


def _day() -> Column:
    return F.col("created_date_utc_min")


def additional_packages_condition(cfg: Config) -> Column:
    saved = F.col("tracking_number_count_existing")
    return (saved >= 1) & (_count() > saved) & (_day() >= F.lit(cfg.lookback_start))


def unshipped_condition(cfg: Config) -> Column:
    cutoff = cfg.unshipped_cutoff()
    if cutoff is None:
        return F.lit(False)
    return (_count() == 0) & _day().between(F.lit(cfg.lookback_start), F.lit(cutoff))


def failed_condition(cfg: Config) -> Column:
    return contains_text("external_fulfillment_status_list", cfg.failure_marker) & (
        _day() >= F.lit(cfg.failure_window_start)
    )


def newly_failed_condition(cfg: Config) -> Column:
    return failed_condition(cfg) & ~contains_text(
        "external_fulfillment_status_list_existing", cfg.failure_marker
    )


def international_condition(cfg: Config) -> Column:
    return ~F.lower("shipping_country").isin(*cfg.domestic_countries)


def po_box_condition(cfg: Config) -> Column:
    return contains_any("shipping_address_line1", cfg.po_box_markers)


def watched_center_condition(cfg: Config) -> Column:
    return contains_text("dc_list", cfg.watched_center_marker)


def additional_packages(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Orders that gained another tracking number since the saved snapshot."""
    return cmp.where(additional_packages_condition(cfg))


def unshipped_orders(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Orders with no tracking number some business days after their first shipment row."""
    return cmp.where(unshipped_condition(cfg))


def failed_fulfillments(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Recent orders where some shipment reports a failed fulfilment."""
    return cmp.where(failed_condition(cfg))


def newly_failed_fulfillments(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Recent failed orders whose saved status list showed no failure."""
    return cmp.where(newly_failed_condition(cfg))


def international_orders(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Orders whose ship-to country text is not one of the domestic spellings."""
    return cmp.where(international_condition(cfg))


def po_box_orders(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Orders whose first address line looks like a post office box."""
    return cmp.where(po_box_condition(cfg))


def watched_center_orders(cmp: DataFrame, cfg: Config) -> DataFrame:
    """Orders with a surviving shipment from the watched center."""
    return cmp.where(watched_center_condition(cfg))


# Published table name of each rule of the daily job, in publishing order.
DAILY_RULES: dict[str, Callable[[Config], Column]] = {
    "multitracks": additional_packages_condition,
    "unshipped_warning": unshipped_condition,
    "fail_warning": failed_condition,
    "international_warning": international_condition,
    "po_box_warning": po_box_condition,
    "sossinflow_order": watched_center_condition,
}

# The earlier job: no order data, and the failure rule looks at the saved status.
SHIPMENT_ONLY_RULES: dict[str, Callable[[Config], Column]] = {
    "multitracks": additional_packages_condition,
    "unshipped_warning": unshipped_condition,
    "fail_warning": newly_failed_condition,
}

OUTPUT_TABLE_PREFIX = "fulf_detector_output_"
