"""Exact percentiles per group without gathering a group into one task.

The values are range-partitioned and sorted by (group, value) across the cluster, so a
large group is spread over many tasks. Each row's position inside its group is its
position inside its partition plus the number of rows of the same group in earlier
partitions; those offsets come from a table of (partition, group) counts that has at
most partitions + groups rows. The sorted, numbered rows are written once so that every
later step sees the same numbering.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_within_groups(
    df: DataFrame, group: str, value: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rows of ``df`` with ``_pos``: their 1-based rank by ``value`` inside ``group``."""
    numbered = materialize(
        df.select(group, value)
        .orderBy(F.col(group).asc_nulls_first(), F.col(value).asc_nulls_first())
        .select(
            group,
            value,
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id()
             - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)).alias("_local"),
        )
    )
    counts = numbered.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group, "_first_local",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    o = offsets.withColumnRenamed(group, "_o_group").withColumnRenamed("_part", "_o_part")
    joined = numbered.join(
        o, (numbered["_part"] == o["_o_part"]) & numbered[group].eqNullSafe(o["_o_group"])
    )
    return joined.select(
        group, value, (F.col("_offset") + F.col("_local") - F.col("_first_local") + 1).alias("_pos")
    )


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    percentiles: Mapping[str, float],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Per ``group``: row count ``n`` and, per output name, the smallest value ``v`` such
    that at least the given share of the group's values is at or below ``v``.

    The rank of that value is ceil(p * n), computed in exact integer arithmetic.
    """
    ranked = number_within_groups(df.where(F.col(value).isNotNull()), group, value, materialize)
    sizes = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    # One (group, name, rank) row per wanted percentile; joining on (group, position)
    # spreads the lookup over all partitions instead of sending a group to one task.
    targets = []
    for name, p in percentiles.items():
        frac = Fraction(p).limit_denominator(1_000_000)
        exact = F.col("n").cast("decimal(38,0)") * frac.numerator + (frac.denominator - 1)
        rank = F.floor(exact / F.lit(frac.denominator).cast("decimal(38,0)")).cast("bigint")
        targets.append(sizes.select(F.col(group).alias("_t_group"), "n", F.lit(name).alias("_name"),
                                    rank.alias("_rank")))
    wanted = reduce(DataFrame.unionByName, targets)
    picked = ranked.join(
        wanted, ranked[group].eqNullSafe(wanted["_t_group"]) & (ranked["_pos"] == wanted["_rank"])
    ).select(F.col("_t_group").alias(group), "n", "_name", value)
    found = picked.groupBy(group, "n").pivot("_name", list(percentiles)).agg(F.first(value))
    return sizes.join(found.drop("n"), sizes[group].eqNullSafe(found[group]), "left").select(
        sizes[group], sizes["n"], *[found[name] for name in percentiles]
    )
