"""parcelwatch: order-fulfilment monitoring on Spark.

Cleans shipment and order feeds, rolls shipments up to one row per order, compares each
run with the previous run's snapshot and publishes the orders that need attention.
"""

from parcelwatch.config import Config

__all__ = ["Config"]
