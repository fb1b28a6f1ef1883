"""Cleaning of the shipment and order feeds: narrow, per-row steps with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch import schemas
from parcelwatch.config import DEFAULT_CENTER_NAMES
from parcelwatch.functions import center_name


def drop_canceled(df: DataFrame, canceled_status: str = "canceled") -> DataFrame:
    """Keep rows whose lower-cased delivery status is not exactly ``canceled_status``.

    A NULL status is dropped as well (the comparison is NULL); other spellings such as
    'Cancelled' or 'canceled ' are kept.
    """
    return df.where(F.lower("delivery_status") != F.lit(canceled_status))


def label_distribution_center(
    df: DataFrame, mapping: Mapping[str, str] = DEFAULT_CENTER_NAMES
) -> DataFrame:
    """Append ``dc``: the center name of the trimmed ``distribution_center_id``."""
    return df.withColumn("dc", center_name("distribution_center_id", mapping))


def clean_fulfillments(
    fulfillments: DataFrame,
    mapping: Mapping[str, str] = DEFAULT_CENTER_NAMES,
    canceled_status: str = "canceled",
) -> DataFrame:
    """Non-canceled shipment rows with their ten columns and the center name ``dc``."""
    projected = fulfillments.select(*schemas.FULFILLMENTS.fieldNames())
    return label_distribution_center(drop_canceled(projected, canceled_status), mapping)


def clean_orders(orders: DataFrame) -> DataFrame:
    """The 46 order columns, with NULL shown as '' in the descriptive text fields.

    No row is filtered: repeated rows and repeated ids stay.
    """
    filled = set(schemas.ORDER_FIELDS_FILLED_EMPTY)
    return orders.select(
        *[
            F.coalesce(F.col(name), F.lit("")).alias(name) if name in filled else F.col(name)
            for name in schemas.ORDERS.fieldNames()
        ]
    )
