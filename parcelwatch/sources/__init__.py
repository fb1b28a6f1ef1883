"""Readers and writers: feeds, the versioned snapshot store and published tables."""

from parcelwatch.sources.feeds import LoadLosses, conform, read_fulfillments, read_orders, read_snapshot_file
from parcelwatch.sources.sinks import TableSink
from parcelwatch.sources.snapshots import SnapshotExistsError, SnapshotStore, VersionedTable

__all__ = [
    "LoadLosses",
    "SnapshotExistsError",
    "SnapshotStore",
    "TableSink",
    "VersionedTable",
    "conform",
    "read_fulfillments",
    "read_orders",
    "read_snapshot_file",
]
