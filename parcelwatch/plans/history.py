"""Rules replayed over a range of run days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwatch.config import Config
from parcelwatch.operators.clean import clean_fulfillments
from parcelwatch.operators.history import change_alert_history, grace_backtest, order_activity, unshipped_calendar
from parcelwatch.plans.context import JobContext

CALENDAR_DAYS = 7
REPLAY_DAYS = 30


def unshipped_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshipped-order warnings for each of the seven run days ending on the feed's run day."""
    ctx = JobContext(spark, data_dir, job="unshipped_week_calendar")
    start = ctx.cfg.as_of - dt.timedelta(days=CALENDAR_DAYS - 1)
    return unshipped_calendar(order_activity(ctx.clean), ctx.cfg, start, CALENDAR_DAYS)


def alert_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra-package and new-failure alerts for each of the 30 run days ending on the run day."""
    ctx = JobContext(spark, data_dir, job="alert_backfill_replay")
    end = ctx.cfg.as_of
    start = end - dt.timedelta(days=REPLAY_DAYS - 1)
    return change_alert_history(ctx.clean, ctx.cfg, start, end)


def unshipped_grace_backtest(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Unshipped-order warnings that each grace period from 0 to 7 days would have raised, and how many orders shipped later.

    The days replayed run by default from the feed's first creation day to its run day. A feed
    without dated changes gives eight rows of zeros.
    """
    feed = JobContext(spark, data_dir, job="unshipped_grace_backtest").fulfillments
    first, newest = feed.agg(F.to_date(F.min("created_date_utc")), F.to_date(F.max("updated_date_utc"))).first()
    last = end or (newest + dt.timedelta(days=1) if newest else None)
    cfg = Config(as_of=last or dt.date.max)
    return grace_backtest(clean_fulfillments(feed, cfg.center_names, cfg.canceled_status), cfg, *(F.lit(day).cast("date") for day in (start or first, last)))
