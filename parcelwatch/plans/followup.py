"""Jobs that follow alerts up: the staff's list of changes and the customers' package notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from parcelwatch.operators import rules
from parcelwatch.operators.compare import enrich_with_orders
from parcelwatch.operators.followup import alert_states, not_yet_announced, package_notices
from parcelwatch.operators.rollup import rollup_flags
from parcelwatch.operators.rule_reports import matched_rules
from parcelwatch.plans.alerts import comparison
from parcelwatch.plans.context import JobContext
from parcelwatch.sources import TableSink, VersionedTable

PACKAGE_NOTICES = StructType([
    StructField("order_id", LongType()),
    StructField("email", StringType()),
    StructField("new_tracking_numbers", ArrayType(StringType())),
])


def last_working_day(before: dt.date) -> dt.date:
    """The last day from Monday to Friday before a date."""
    return before - dt.timedelta(days={1: 3, 7: 2}.get(before.isoweekday(), 1))


def staff_alert_followup(spark: SparkSession, data_dir: str, previous_as_of: dt.date | None = None) -> DataFrame:
    """Alerts for staff as changes since the last run: (rule, order_id, state), state being new, open or ended.

    The last run's alerts are those that the saved snapshot gives on ``previous_as_of``, by default
    the last working day before this run. The unshipped rule rests at weekends, so it then
    reports nothing, not even ended alerts. The extra-package rule addresses customers and
    is left out.
    """
    ctx = JobContext(spark, data_dir, job="staff_alert_followup")
    cfg = ctx.cfg
    resting = {"multitracks"} | ({"unshipped_warning"} if cfg.unshipped_cutoff() is None else set())
    staff_rules = {name: rule for name, rule in rules.DAILY_RULES.items() if name not in resting}
    now = enrich_with_orders(rollup_flags(ctx.clean, cfg), ctx.clean_orders)
    saved = enrich_with_orders(ctx.snapshot_store().read(), ctx.clean_orders)
    then = cfg.on(previous_as_of or last_working_day(cfg.as_of))
    return alert_states(matched_rules(now, cfg, staff_rules), matched_rules(saved, then, staff_rules))


def announce_packages(extra_packages: DataFrame, outbox: VersionedTable, tables: TableSink) -> DataFrame:
    """Add a version to ``outbox`` with the notices due now, and return them.

    The outbox is also the memory of what was announced, so a notice and the record of it are
    committed together. Orders without an e-mail address are published first, as
    ``undeliverable_notices``; they stay due until there is an address.
    """
    notices = tables.materialize("package_notices", package_notices(extra_packages))
    tables.publish("undeliverable_notices", notices.where("email = ''").drop("email"))
    due = not_yet_announced(notices.where("email <> ''"), outbox.read_all())
    return outbox.save_and_read(due)[1]


def package_notice_outbox(spark: SparkSession, data_dir: str, job_folder: str | None = None) -> DataFrame:
    """E-mails due about extra packages: order, address and the tracking numbers that are new to the customer.

    A second run in the same ``job_folder`` leaves out what the first one announced. By default a
    run gets a new folder and so remembers nothing.
    """
    ctx = JobContext(spark, data_dir, job="package_notice_outbox", run_folder=job_folder)
    outbox = VersionedTable(spark, f"{ctx.run_folder}/outbox", PACKAGE_NOTICES)
    extra_packages = rules.additional_packages(comparison(ctx), ctx.cfg)
    return announce_packages(extra_packages, outbox, ctx.tables)
