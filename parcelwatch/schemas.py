"""Declared schemas of the feeds, the order roll-up, the snapshot and the comparison."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S = StringType()
_TS = TimestampNTZType()
_MONEY = DecimalType(10, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FULFILLMENTS = _struct(
    ("order_id", LongType()),
    ("created_date_utc", _TS),
    ("updated_date_utc", _TS),
    ("delivery_status", _S),
    ("tracking_number", _S),
    ("shipping_carrier", _S),
    ("shipping_class", _S),
    ("distribution_center_id", _S),
    ("external_fulfillment_status", _S),
    ("shipped_date_utc", _S),
)

ORDERS = _struct(
    ("id", LongType()),
    ("site_name", _S),
    ("site_order_id", _S),
    ("created_date_utc", _TS),
    ("public_notes", _S),
    ("private_notes", _S),
    ("special_instructions", _S),
    ("total_price", _MONEY),
    ("total_tax_price", _MONEY),
    ("total_shipping_price", _MONEY),
    ("total_shipping_tax_price", _MONEY),
    ("requested_shipping_carrier", _S),
    ("requested_shipping_class", _S),
    ("flag_id", _S),
    ("flag_description", _S),
    ("order_tags", _S),
    ("distribution_center_type_rollup", _S),
    ("checkout_status", _S),
    ("payment_status", _S),
    ("shipping_status", _S),
    ("checkout_date_utc", _TS),
    ("payment_date_utc", _TS),
    ("shipping_date_utc", _TS),
    ("buyer_user_id", _S),
    ("buyer_email_address", _S),
    ("payment_method", _S),
    ("payment_transaction_id", _S),
    ("payment_credit_card_last4", _S),
    ("shipping_company_name", _S),
    ("shipping_daytime_phone", _S),
    ("shipping_address_line1", _S),
    ("shipping_address_line2", _S),
    ("shipping_city", _S),
    ("shipping_state_or_province", _S),
    ("shipping_postal_code", _S),
    ("shipping_country", _S),
    ("billing_company_name", _S),
    ("billing_daytime_phone", _S),
    ("billing_address_line1", _S),
    ("billing_address_line2", _S),
    ("billing_city", _S),
    ("billing_state_or_province_name", _S),
    ("billing_postal_code", _S),
    ("billing_country", _S),
    ("promotion_code", _S),
    ("promotion_amount", _MONEY),
)

# Order text fields in which a missing value is shown as empty text.
ORDER_FIELDS_FILLED_EMPTY = (
    "public_notes",
    "private_notes",
    "flag_description",
    "order_tags",
    "payment_method",
    "payment_transaction_id",
    "shipping_company_name",
    "billing_company_name",
    "promotion_code",
)

ROLLUP = _struct(
    ("order_id", LongType()),
    ("created_date_utc_min", DateType()),
    ("tracking_number_list", _S),
    ("tracking_number_count", LongType()),
    ("delivery_status_list", _S),
    ("shipping_carrier_list", _S),
    ("external_fulfillment_status_list", _S),
    ("dc_list", _S),
)

# The five per-order lists and the shipment field each one joins.
LIST_SOURCES = (
    ("tracking_number_list", "tracking_number"),
    ("delivery_status_list", "delivery_status"),
    ("shipping_carrier_list", "shipping_carrier"),
    ("external_fulfillment_status_list", "external_fulfillment_status"),
    ("dc_list", "dc"),
)

# The snapshot columns that the comparison reads back.
SNAPSHOT_READ = _struct(
    ("order_id", LongType()),
    ("tracking_number_count", LongType()),
    ("tracking_number_list", _S),
    ("external_fulfillment_status_list", _S),
)

# Order columns carried into the per-order view: all but the key and the tags.
ORDER_COLUMNS_CARRIED = tuple(f.name for f in ORDERS.fields if f.name not in ("id", "order_tags"))

ENRICHED_COLUMNS = tuple(ROLLUP.fieldNames()) + ORDER_COLUMNS_CARRIED

EXISTING_SUFFIX = "_existing"
COMPARISON_COLUMNS = ENRICHED_COLUMNS + tuple(
    f"{c}{EXISTING_SUFFIX}" for c in SNAPSHOT_READ.fieldNames()[1:]
)

# Schema of the (rule, order_id) result of a whole run.
RULE_MATCHES = _struct(("rule", _S), ("order_id", LongType()))
