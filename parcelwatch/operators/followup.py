"""Follow-up of alerts between runs: what is new to staff, and what customers have not been told."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alert_states(current: DataFrame, previous: DataFrame) -> DataFrame:
    """(rule, order_id, state) for every pair in either set: 'new', 'open' or 'ended'.

    A NULL order id is one value. Repeated pairs count once.
    """
    both = current.select("rule", "order_id", F.lit(True).alias("now")).union(
        previous.select("rule", "order_id", F.lit(False).alias("now"))
    )
    state = F.when(~F.bool_or("now"), "ended").when(F.bool_and("now"), "new").otherwise("open")
    return both.groupBy("rule", "order_id").agg(state.alias("state"))


def listed_numbers(c: str) -> Column:
    """Tracking numbers of a comma-joined list: outer spaces removed, empty slots dropped."""
    parts = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), ","), lambda part: F.trim(part))
    return F.filter(parts, lambda part: part != "")


def package_notices(extra_packages: DataFrame) -> DataFrame:
    """(order_id, email, new_tracking_numbers) of the extra-package alerts that hold a number not saved before.

    ``email`` is in lower case without outer spaces, '' when there is none. Numbers are distinct
    and ascending.
    """
    new = F.array_except(listed_numbers("tracking_number_list"), listed_numbers("tracking_number_list_existing"))
    return extra_packages.select(
        "order_id",
        F.coalesce(F.lower(F.trim("buyer_email_address")), F.lit("")).alias("email"),
        F.sort_array(new).alias("new_tracking_numbers"),
    ).where(F.size("new_tracking_numbers") > 0).distinct()


def not_yet_announced(notices: DataFrame, announced: DataFrame) -> DataFrame:
    """Notices without the numbers that earlier ones told the same address for the same order."""
    told = announced.groupBy("order_id", "email").agg(F.array_distinct(F.flatten(F.collect_list("new_tracking_numbers"))).alias("told"))
    left = F.array_except("new_tracking_numbers", F.coalesce("told", F.array().cast("array<string>")))
    return (
        notices.join(told, ["order_id", "email"], "left")
        .select("order_id", "email", left.alias("new_tracking_numbers"))
        .where(F.size("new_tracking_numbers") > 0)
    )
