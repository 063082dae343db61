"""Each table job equals the same computation written in DuckDB SQL.

The SQL files sit beside the jobs. They are written with window functions and
joins, independently of the array-based Spark plans.
"""

import os
from pathlib import Path

import pytest

import repurchase
from repurchase.operators import backtest, features, gap_series, ordering, profiles, quality, weekly
from repurchase.plans import incremental
from repurchase.sources import csv_exports

from oracle import assert_same, duckdb_result, rows

LIB = Path(repurchase.__file__).parent
SQL_DIR = LIB / "operators"

CASES = [
    ("training_table", features.run_training_table, ["contact_key"]),
    ("scoring_features", features.run_scoring_features, ["contact_key"]),
    ("documented_training_table", features.run_documented_training_table, ["contact_key"]),
    ("documented_scoring_features", features.run_documented_scoring_features, ["contact_key"]),
    ("next_purchase_days", features.run_next_purchase_days, ["contact_key"]),
    ("label_comparison", features.run_label_comparison, ["contact_key"]),
    ("scored_not_trained", features.run_scored_not_trained, ["contact_key"]),
    ("transactions_per_customer", profiles.run_transactions_per_customer, ["contact_key"]),
    ("avg_quantity_per_customer", profiles.run_avg_quantity_per_customer, ["contact_key"]),
    ("customer_span", profiles.run_customer_span, ["contact_key"]),
    ("customer_profiles", profiles.run_customer_profiles, ["contact_key"]),
    ("customer_totals", profiles.run_customer_totals, ["contact_key"]),
    ("online_share_per_customer", profiles.run_online_share_per_customer, ["contact_key"]),
    ("latest_transaction_per_customer", profiles.run_latest_transaction_per_customer, ["contact_key"]),
    ("rfm_table", profiles.run_rfm_table, ["contact_key"]),
    ("top_customers_by_revenue", profiles.run_top_customers_by_revenue, ["contact_key"]),
    ("top_customers_by_transactions", profiles.run_top_customers_by_transactions, ["contact_key"]),
    ("ranked_profiles", profiles.run_ranked_profiles, ["measure", "contact_key"]),
    ("weekly_sales", weekly.run_weekly_sales, ["week_start"]),
    ("weekly_sales_range", weekly.run_weekly_sales_range, ["total_min"]),
    ("customer_weekly_rollup", weekly.run_customer_weekly_rollup, ["contact_key", "week_start"]),
    ("weekly_sales_by_channel", weekly.run_weekly_sales_by_channel, ["week_start", "is_online"]),
    ("weekly_active_customers", weekly.run_weekly_active_customers, ["week_start"]),
    ("first_week_cohorts", weekly.run_first_week_cohorts, ["cohort_week", "week_offset"]),
    ("new_customers_per_week", weekly.run_new_customers_per_week, ["week_start"]),
    ("weekly_repeat_rate", weekly.run_weekly_repeat_rate, ["week_start"]),
    ("weekly_sales_moving_average", weekly.run_weekly_sales_moving_average, ["week_start"]),
    ("weekly_sales_year_over_year", weekly.run_weekly_sales_year_over_year, ["week_start"]),
    ("weekly_sales_restatements", weekly.run_weekly_sales_restatements, ["week_start", "known_week"]),
    ("purchase_gap_series", gap_series.run_purchase_gap_series, ["contact_key", "purchase_day"]),
    ("gap_histogram", gap_series.run_gap_histogram, ["gap_days"]),
    ("lifetime_gap_stats", gap_series.run_lifetime_gap_stats, ["contact_key"]),
    ("customer_key_spellings", quality.run_customer_key_spellings, ["raw_key"]),
    ("online_flag_values", quality.run_online_flag_values, ["raw_value"]),
    ("log_quality_report", quality.run_log_quality_report, ["check_name"]),
    ("duplicate_transactions", quality.run_duplicate_transactions, ["transaction"]),
    ("late_rows_per_week", quality.run_late_rows_per_week, ["delivery_week"]),
]


OTHER_CASES = [
    ("sources/csv_export_rejects.sql", csv_exports.run_csv_export_rejects, ["file_name", "line_no"]),
    ("operators/scoring_features_all_dates.sql", backtest.run_scoring_features_all_dates, ["scoring_date", "contact_key"]),
    ("operators/label_balance_per_cutoff.sql", backtest.run_label_balance_per_cutoff, ["cutoff"]),
    ("plans/feature_state_upsert.sql", incremental.run_feature_state_upsert, ["contact_key"]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file,job,key", OTHER_CASES, ids=[c[0].split("/")[1][:-4] for c in OTHER_CASES])
def test_other_jobs_match_sql(spark, data_root, dataset, sql_file, job, key):
    data_dir = os.path.join(data_root, dataset)
    assert_same(job(spark, data_dir), (LIB / sql_file).read_text(), data_dir, key, rel=1e-7)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sort_transactions_order_and_rows(spark, data_root, dataset):
    """Positions are 1..N in the required order; rows tied on every sort key may swap."""
    data_dir = os.path.join(data_root, dataset)
    got = ordering.run_sort_transactions(spark, data_dir).toPandas().sort_values("position")
    assert list(got["position"]) == list(range(1, len(got) + 1))
    expected = duckdb_result((SQL_DIR / "sort_transactions.sql").read_text(), data_dir)
    cols = [c for c in got.columns if c != "position"]

    def canon(records):
        # Nullable integer columns arrive as floats from one engine and ints from the other.
        return sorted(repr(tuple(int(v) if isinstance(v, float) and v.is_integer() else v for v in r)) for r in records)

    assert canon(rows(got, cols)) == canon(rows(expected, cols))
    keys = ["date_key", "contact_key", "received_at", "transaction"]
    ordered = rows(got, keys)
    want = rows(expected.sort_values("position"), keys)
    assert ordered == want
