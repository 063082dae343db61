"""Every job by name, as a function of ``(spark, data_dir)``.

Used by the command line (``python -m repurchase``); each function reads the
tables it needs from ``data_dir`` and returns its result as a DataFrame. Only
``import_log`` reads ``;``-separated files there. Jobs about one week also take
its ``cutoff`` or ``scoring_date``, and scoring a stored ``model``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repurchase.operators import backtest, features, gap_series, ordering, profiles, quality, reach, sales_forecast, weekly
from repurchase.plans import buying, incremental, models, predict, probabilities, retrain
from repurchase.sources import csv_exports, csv_files, transactions

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "import_log": csv_files.run_import_log,
    "load_transactions": transactions.run_load_transactions,
    "load_csv_exports": csv_exports.run_load_csv_exports,
    "csv_export_rejects": csv_exports.run_csv_export_rejects,
    "export_file_status": csv_exports.run_export_file_status,
    "customer_key_spellings": quality.run_customer_key_spellings,
    "online_flag_values": quality.run_online_flag_values,
    "log_quality_report": quality.run_log_quality_report,
    "duplicate_transactions": quality.run_duplicate_transactions,
    "late_rows_per_week": quality.run_late_rows_per_week,
    "training_table": features.run_training_table,
    "scoring_features": features.run_scoring_features,
    "documented_training_table": features.run_documented_training_table,
    "documented_scoring_features": features.run_documented_scoring_features,
    "next_purchase_days": features.run_next_purchase_days,
    "label_comparison": features.run_label_comparison,
    "scored_not_trained": features.run_scored_not_trained,
    "training_tables_all_cutoffs": backtest.run_training_tables_all_cutoffs,
    "scoring_features_all_dates": backtest.run_scoring_features_all_dates,
    "label_balance_per_cutoff": backtest.run_label_balance_per_cutoff,
    "feature_drift_per_week": backtest.run_feature_drift_per_week,
    "transactions_per_customer": profiles.run_transactions_per_customer,
    "avg_quantity_per_customer": profiles.run_avg_quantity_per_customer,
    "customer_span": profiles.run_customer_span,
    "customer_profiles": profiles.run_customer_profiles,
    "customer_totals": profiles.run_customer_totals,
    "online_share_per_customer": profiles.run_online_share_per_customer,
    "latest_transaction_per_customer": profiles.run_latest_transaction_per_customer,
    "rfm_table": profiles.run_rfm_table,
    "top_customers_by_revenue": profiles.run_top_customers_by_revenue,
    "top_customers_by_transactions": profiles.run_top_customers_by_transactions,
    "ranked_profiles": profiles.run_ranked_profiles,
    "sort_transactions": ordering.run_sort_transactions,
    "weekly_sales": weekly.run_weekly_sales,
    "weekly_sales_range": weekly.run_weekly_sales_range,
    "customer_weekly_rollup": weekly.run_customer_weekly_rollup,
    "weekly_sales_by_channel": weekly.run_weekly_sales_by_channel,
    "weekly_active_customers": weekly.run_weekly_active_customers,
    "approx_weekly_active_customers": weekly.run_approx_weekly_active_customers,
    "approx_revenue_percentiles": weekly.run_approx_revenue_percentiles,
    "first_week_cohorts": weekly.run_first_week_cohorts,
    "new_customers_per_week": weekly.run_new_customers_per_week,
    "weekly_repeat_rate": weekly.run_weekly_repeat_rate,
    "weekly_sales_moving_average": weekly.run_weekly_sales_moving_average,
    "weekly_sales_year_over_year": weekly.run_weekly_sales_year_over_year,
    "weekly_sales_restatements": weekly.run_weekly_sales_restatements,
    "purchase_gap_series": gap_series.run_purchase_gap_series,
    "gap_histogram": gap_series.run_gap_histogram,
    "lifetime_gap_stats": gap_series.run_lifetime_gap_stats,
    "approx_gap_quantiles": gap_series.run_approx_gap_quantiles,
    "train_validation_split": models.run_train_validation_split,
    "kfold_assign": models.run_kfold_assign,
    "train_naive_bayes": models.run_train_naive_bayes,
    "train_logistic_regression": models.run_train_logistic_regression,
    "holdout_accuracy": models.run_holdout_accuracy,
    "holdout_confusion": models.run_holdout_confusion,
    "model_selection": models.run_model_selection,
    "train_random_forest": predict.run_train_random_forest,
    "predict_next_week": predict.run_predict_next_week,
    "predict_next_week_documented": predict.run_predict_next_week_documented,
    "weekly_production_run": predict.run_weekly_production_run,
    "weekly_retrain": retrain.run_weekly_retrain,
    "warm_start_mlp": retrain.run_warm_start_mlp,
    "prediction_backtest": retrain.run_prediction_backtest,
    "feature_state_upsert": incremental.run_feature_state_upsert,
    "customer_state_compaction": incremental.run_customer_state_compaction,
    "corrected_transactions": transactions.run_corrected_transactions,
    "return_curve": gap_series.run_return_curve,
    "score_with_saved_model": predict.run_score_with_saved_model,
    "targeting_lift": models.run_targeting_lift,
    "purchase_forecast": buying.run_purchase_forecast,
    "purchase_probabilities": probabilities.run_purchase_probabilities,
    "sales_forecast": sales_forecast.run_sales_forecast,
    "trailing_active_customers": reach.run_trailing_active_customers,
}
