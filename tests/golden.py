"""A small hand-made case with rows on each rule boundary (run day Wednesday 2024-02-14)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from parcelwatch import schemas
from parcelwatch.config import Config

AS_OF = dt.date(2024, 2, 14)
CFG = Config(as_of=AS_OF)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _shipment(order_id, created, status, tracking, carrier, center, fulfilment):
    return (order_id, ts(created) if created else None, ts("2024-02-13 12:00:00"), status, tracking,
            carrier, "Ground", center, fulfilment, None)


SHIPMENTS = [
    _shipment(1, "2024-01-15 09:00:00", "Complete", "A1", "UPS", "-1000", "Accepted"),
    _shipment(1, "2024-01-16 09:00:00", "InTransit", "A2", "FedEx", "-1003", "Accepted"),
    _shipment(2, "2024-01-14 23:59:59", "Complete", "B1", "UPS", "-1001", "Accepted"),
    _shipment(2, "2024-02-13 09:00:00", "Complete", "B2", "UPS", "-1001", "Accepted"),
    _shipment(3, "2024-02-10 09:00:00", "Complete", "C1", "UPS", "-1002", "Accepted"),
    _shipment(3, "2024-02-10 10:00:00", "Complete", "C1", "UPS", "-1004", "Accepted"),
    _shipment(4, "2024-02-12 23:59:59", "Pending", None, None, " 3 ", None),
    _shipment(4, "2024-02-13 09:00:00", "Pending", None, None, "99", None),
    _shipment(4, "2024-02-13 10:00:00", "Pending", None, None, None, None),
    _shipment(5, "2024-02-13 09:00:00", "Pending", None, None, "-1005", "Failed"),
    _shipment(6, "2024-02-12 00:00:00", "Pending", "F1", "USPS", "-1006", "FAILED"),
    _shipment(7, "2024-02-13 09:00:00", "Pending", "G1", "UPS", "-1007", "Failed"),
    _shipment(8, "2024-02-01 09:00:00", "CANCELED", "H1", "UPS", "3", "Accepted"),
    _shipment(8, "2024-02-01 10:00:00", None, None, None, "3", None),
    _shipment(9, "2024-02-11 09:00:00", "Cancelled", "", "UPS", "-1000", "Failed"),
    _shipment(10, "2024-02-05 09:00:00", "Pending", None, None, "-1000", None),
    _shipment(10, "2024-02-05 10:00:00", "Pending", None, None, "-1000", None),
    _shipment(10, "2024-02-05 11:00:00", "Complete", "J1", "UPS", "-1000", "Accepted"),
    _shipment(10, "2024-02-05 12:00:00", "Pending", None, None, "-1000", None),
]

ORDER_ROWS = [
    (1, "US", "1 Main St", "Review", "vip"),
    (2, "United States", "PO Box 12", None, None),
    (3, "USA", "POBox 3", None, None),
    (4, None, None, None, None),
    (5, "", "9 Expo Boxes Rd", None, None),
    (6, "CA", "p.o. box 6", None, None),
    (7, "united states of america", "USPS Box 7", None, None),
    (8, "MX", "PO Box 8", None, None),
    (9, "us", "1 Main St", None, None),
    (11, "MX", "PO Box 11", None, None),
]

SNAPSHOT_ROWS = [
    (1, None, "A1", 1, "", "", "Accepted", ""),
    (2, None, "B1", 1, "", "", "Accepted", ""),
    (3, None, "", 0, "", "", "", ""),
    (6, None, "F1", 1, "", "", "Accepted", ""),
    (7, None, "G1", 1, "", "", "Failed", ""),
    (12, None, "L1", 1, "", "", "Accepted", ""),
]


def orders_rows():
    names = schemas.ORDERS.fieldNames()
    rows = []
    for oid, country, line1, flag, tags in ORDER_ROWS:
        values = dict.fromkeys(names)
        values.update(id=oid, shipping_country=country, shipping_address_line1=line1,
                      flag_description=flag, order_tags=tags)
        rows.append(tuple(values[n] for n in names))
    return rows


def frames(spark: SparkSession, extra_shipments=()):
    return (
        spark.createDataFrame(SHIPMENTS + list(extra_shipments), schemas.FULFILLMENTS),
        spark.createDataFrame(orders_rows(), schemas.ORDERS),
        spark.createDataFrame(SNAPSHOT_ROWS, schemas.ROLLUP),
    )


def write_data_dir(spark: SparkSession, folder: str) -> str:
    """Write the case as a data folder of the three Parquet inputs."""
    fulfillments, orders, snapshot = frames(spark)
    fulfillments.write.parquet(os.path.join(folder, "fulfillments.parquet"))
    orders.write.parquet(os.path.join(folder, "shop_orders.parquet"))
    snapshot.write.parquet(os.path.join(folder, "order_snapshot.parquet"))
    return folder
