"""Follow-up jobs agree with their reference SQL, and nothing is announced twice."""

import datetime as dt
import os

import pytest

from parcelwatch.operators import rules
from parcelwatch.plans import followup, reference_sql
from parcelwatch.plans.alerts import comparison
from parcelwatch.plans.context import JobContext
from parcelwatch.sources import TableSink, VersionedTable
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import duck

CASES = {
    "staff_alert_followup": (followup.staff_alert_followup, reference_sql.STAFF_ALERT_FOLLOWUP_SQL),
    "package_notice_outbox": (followup.package_notice_outbox, reference_sql.PACKAGE_NOTICE_OUTBOX_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{dataset}"
    df = job(spark, data_dir)
    assert_same_bag(spark_rows(df), duck_rows(duck(data_dir), sql, df.columns))


def test_second_run_announces_nothing(spark, tiny_dir, tmp_folder):
    ctx = JobContext(spark, tiny_dir, job="notices")
    extra = rules.additional_packages(comparison(ctx), ctx.cfg)
    outbox = VersionedTable(spark, os.path.join(tmp_folder, "outbox"), followup.PACKAGE_NOTICES)
    tables = TableSink(spark, os.path.join(tmp_folder, "tables"))
    assert followup.announce_packages(extra, outbox, tables).count() > 0
    assert followup.announce_packages(extra, outbox, tables).count() == 0


def test_job_folder_remembers_announcements(spark, tiny_dir, tmp_folder):
    assert followup.package_notice_outbox(spark, tiny_dir, tmp_folder).count() > 0
    assert followup.package_notice_outbox(spark, tiny_dir, tmp_folder).count() == 0


def test_number_added_later_is_announced_alone(spark, tmp_folder):
    # Made-up orders: one gains a package after its first notice, one has no address.
    columns = "order_id long, buyer_email_address string, tracking_number_list string, tracking_number_list_existing string"
    outbox = VersionedTable(spark, os.path.join(tmp_folder, "outbox"), followup.PACKAGE_NOTICES)
    tables = TableSink(spark, os.path.join(tmp_folder, "tables"))
    first = spark.createDataFrame([(1, " A@x.org ", "t1, t2,,t2", "t1"), (2, None, "u1,u2", "u1")], columns)
    later = spark.createDataFrame([(1, "a@x.org", "t1,t2,t3", "t1"), (2, " ", "u1,u2", "u1")], columns)
    assert spark_rows(followup.announce_packages(first, outbox, tables)) == [(1, "a@x.org", ("t2",))]
    assert spark_rows(followup.announce_packages(later, outbox, tables)) == [(1, "a@x.org", ("t3",))]
    assert spark_rows(tables.read("undeliverable_notices")) == [(2, ("u2",))]


def test_last_working_day_skips_the_weekend():
    monday = dt.date(2026, 6, 1)
    found = [followup.last_working_day(monday + dt.timedelta(days=n)).isoweekday() for n in range(7)]
    assert found == [5, 1, 2, 3, 4, 5, 5]
