"""Plan shapes: native expressions only, one scan per table for one-pass reports, pushdown."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from faresight.plans import fraud, trips
from faresight.sources.transactions import load_transactions
from faresight.sources.trips import load_trips
from tests.conftest import data_root

TRIP_REPORTS = [
    trips.zero_distance_paid_trips, trips.short_trips, trips.shortest_trips, trips.cast_trip_types,
    trips.trip_features, trips.clean_trips, trips.trip_cleaning_audit, trips.fare_per_mile_by_vendor,
    trips.payment_type_mix, trips.year_over_year_january, trips.monthly_trend_2016, trips.top_fare_hours,
    trips.trip_quality_scan, trips.same_zone_trips, trips.pickup_zone_demand, trips.zone_pair_demand,
    trips.year_over_year_by_zone, trips.clean_fare_per_mile_by_vendor, trips.daily_revenue_by_payment_type,
    trips.cleaned_hourly_profile, trips.approx_fare_quantiles, trips.approx_duration_quantiles_by_hour,
    trips.trip_summary_stats, trips.trip_null_profile, trips.duplicate_trip_records,
]
TX_REPORTS = [
    fraud.fraud_transactions, fraud.balance_consistency_flags, fraud.transaction_type_mix,
    fraud.fraud_prevalence, fraud.fraud_rate_by_type, fraud.fraud_by_day, fraud.fraud_impact_tiers,
    fraud.depletion_fraud_profile, fraud.flag_performance, fraud.large_transfer_rule_backtest,
    fraud.alert_threshold_sweep, fraud.balance_consistency_counts, fraud.mule_accounts,
    fraud.top_cumulative_exposure, fraud.account_activity_summary, fraud.transfer_cashout_chains,
    fraud.approx_distinct_accounts, fraud.approx_daily_active_senders, fraud.enrich_transactions,
    fraud.clean_transactions, fraud.transaction_summary_stats, fraud.transaction_null_profile,
    fraud.transaction_quality_scan, fraud.duplicate_transaction_records,
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("fn", TRIP_REPORTS + TX_REPORTS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, base, fn):
    src = load_trips(spark, base) if fn in TRIP_REPORTS else load_transactions(spark, base)
    plan = _plan(fn(src))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "fn",
    [fraud.transaction_summary_stats, fraud.transaction_null_profile, fraud.balance_consistency_counts,
     fraud.flag_performance, fraud.alert_threshold_sweep, fraud.transaction_quality_scan,
     fraud.large_transfer_rule_backtest],
    ids=lambda f: f.__name__,
)
def test_one_pass_reports_scan_once(spark, base, fn):
    assert _scans(_plan(fn(load_transactions(spark, base)))) == 1


@pytest.mark.parametrize("fn", [trips.trip_summary_stats, trips.trip_null_profile, trips.trip_quality_scan,
                                trips.trip_cleaning_audit], ids=lambda f: f.__name__)
def test_trip_reports_scan_each_month_once(spark, base, fn):
    assert _scans(_plan(fn(load_trips(spark, base)))) == 4


def test_filters_and_columns_reach_the_scan(spark, base):
    plan = _plan(trips.year_over_year_january(load_trips(spark, base)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters: ")]
    assert len(pushed) == 4
    assert all("GreaterThanOrEqual(tpep_pickup_datetime,2015-01-01T00:00)" in line for line in pushed)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: ")]
    assert len(schemas) == 4 and all("store_and_fwd_flag" not in s for s in schemas)
    plan = _plan(fraud.fraud_amount_by_type(load_transactions(spark, base)))
    assert "PushedFilters: [IsNotNull(isFraud), EqualTo(isFraud,1)]" in plan
    assert "ReadSchema: struct<type:string,amount:double,isFraud:int>" in plan


def test_top_k_without_global_sort(spark, base):
    for df in (fraud.mule_accounts(load_transactions(spark, base)), trips.shortest_trips(load_trips(spark, base))):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
