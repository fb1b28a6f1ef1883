"""The per-order view without personal data, in which repeat buyers stay recognizable."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What analysts may see of an order; every other column can name, locate or reach a person.
ANALYST_COLUMNS = (
    "order_id", "created_date_utc_min", "tracking_number_count", "dc_list", "site_name", "created_date_utc",
    "total_price", "total_tax_price", "total_shipping_price", "total_shipping_tax_price",
    "requested_shipping_carrier", "requested_shipping_class", "checkout_status", "payment_status", "shipping_status",
    "payment_method", "shipping_state_or_province", "shipping_country", "promotion_code", "promotion_amount",
)


def keyed_token(spark: SparkSession, value: str, key: bytes) -> Column:
    """HMAC-SHA256 of a text column in hex; NULL stays NULL.

    The key enters the query as a one-row table and not as literals, so plans and event logs
    don't show it.
    """
    if not key:
        raise ValueError("tokens need a key that is not empty")
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = pa.table({"inner": [bytes(b ^ 0x36 for b in block)], "outer": [bytes(b ^ 0x5C for b in block)]})
    secret = spark.createDataFrame(pads)
    inner = F.sha2(F.concat(secret.select("inner").scalar(), F.col(value).cast("binary")), 256)
    return F.sha2(F.concat(secret.select("outer").scalar(), F.unhex(inner)), 256)


def analyst_orders(enriched: DataFrame, key: bytes) -> DataFrame:
    """Order rows reduced to ``ANALYST_COLUMNS`` and ``buyer_token``, which stands for the buyer's user id.

    Two rows have equal tokens if their user ids are equal to the letter. Without the key a
    token can't be computed from a guessed user id.
    """
    return enriched.select(*ANALYST_COLUMNS, keyed_token(enriched.sparkSession, "buyer_user_id", key).alias("buyer_token"))
