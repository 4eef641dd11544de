"""The dashboard's summary table and the daily warehouse load against the bookings themselves."""

from __future__ import annotations

import tempfile

import pytest
from tessera.plans import ride_dashboard, rides
from tests.conftest import compare_with_sql, data_dir, duck

SELECTIONS = [([], []), (["Mini", "Auto"], []), ([], ["Success", "Incomplete"]), (["Bike"], ["Success"]), (["no such vehicle"], [])]
REPORTS = ["ride_kpis", "ride_turnaround", "ride_fulfillment_by_vehicle", "ride_success_distance", "ride_payment_by_status",
           "ride_daily_bookings", "ride_daily_revenue"]


def test_summary_equals_sql(spark):
    root = data_dir("odd")
    summary = ride_dashboard.run_ride_dashboard_summary(spark, root)
    compare_with_sql(summary, duck(root), ride_dashboard.RIDE_DASHBOARD_SUMMARY_SQL)


# ----------------------------------------------------------------- daily load


def folder():
    return tempfile.mkdtemp(prefix="run-warehouse-", dir="/tmp") + "/rides"
