"""Contiguous shards of near equal size in bytes.

Documents are put in one global order and cut where the running total of their sizes passes
equal targets. The order follows a hash of the text, so equal texts lie side by side; where a
cut would split a small group of them it moves to the group's nearer end. Running totals come
from one total per partition and a running sum inside each partition, so no task sees more
than its own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwatch.llm.batches import stored

ORDER = ["text_hash", "doc_id"]


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def with_offsets(sized: DataFrame) -> DataFrame:
    """Adds ``before`` and ``row``: the total size and number of rows that come earlier in the global order."""
    partitions = sized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = stored(
        sized.repartitionByRange(int(partitions), *ORDER).withColumn("part", F.spark_partition_id()), "shard-order"
    )
    # One row for each partition, whatever the number of documents.
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_row"),
    )
    inside = Window.partitionBy("part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumn("upto", F.sum("size").over(inside))
        .withColumn("nth", F.count(F.lit(1)).over(inside))
        .join(F.broadcast(starts), "part")
        .withColumn("before", F.col("part_before") + F.col("upto") - F.col("size"))
        .withColumn("row", F.col("part_row") + F.col("nth") - 1)
        .drop("part", "upto", "nth", "part_before", "part_row")
    )


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", most_moved: float = 0.01) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row.

    Shards are numbered from 0 and differ from the mean size by less than the largest text
    plus ``most_moved`` of the mean, the furthest that a cut moves to keep equal texts
    together. ``slot`` counts a shard's rows from 0 without gaps. A null text counts as an
    empty one; rows with the same id and text stand next to each other. With few documents
    some shards are empty, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("doc_id"), text_size(text).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    )
    placed = stored(with_offsets(sized), "shard-offsets")
    total = placed.agg(F.sum("size").alias("n")).first()["n"] or 0
    targets = [total * k // shards for k in range(1, shards)]
    # The groups of equal texts in which the cuts fall: one for each cut at most.
    straddled = placed.where(F.array_contains(F.array(*[
        (F.col("before") < F.lit(t)) & (F.col("before") + F.col("size") >= F.lit(t)) for t in targets
    ] or [F.lit(False)]), True)).select("text_hash").distinct()
    groups = placed.join(F.broadcast(straddled), "text_hash").groupBy("text_hash").agg(
        F.min("before").alias("start"), F.max(F.col("before") + F.col("size")).alias("end")
    ).collect()
    cuts = []
    for target in targets:
        around = next(((g["start"], g["end"]) for g in groups if g["start"] < target <= g["end"]), (target, target))
        nearer = min(around, key=lambda edge, target=target: abs(edge - target))
        cuts.append(nearer if abs(nearer - target) <= most_moved * total / shards else target)
    shard = sum((F.when(F.col("before") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    numbered = placed.withColumn("shard", shard.cast("int"))
    firsts = numbered.groupBy("shard").agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
