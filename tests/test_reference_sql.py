"""Jobs against their reference SQL, run in DuckDB over the same source tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.filters import status_filter
from ledgerlake.plans import etl, gateway, governance, history, metrics, reports, warehouse
from ledgerlake.sources.tables import read_source

JOBS = {
    "daily_merchant_metrics": metrics.daily_merchant_metrics_job,
    "daily_merchant_volume": metrics.daily_merchant_volume_job,
    "status_mix_by_merchant_day": metrics.status_mix_by_merchant_day_job,
    "kpi_summary": metrics.kpi_summary_job,
    "format_money": metrics.format_money_job,
    "daily_revenue": metrics.daily_revenue_job,
    "merchant_revenue": metrics.merchant_revenue_job,
    "payment_day_columns": metrics.payment_day_columns_job,
    "captured_payments": metrics.captured_payments_job,
    "lookback_payments": metrics.lookback_payments_job,
    "rolling_7_row_amount": reports.rolling_7_row_amount_job,
    "rolling_7_day_amount": reports.rolling_7_day_amount_job,
    "merchant_rank_by_day": reports.merchant_rank_by_day_job,
    "recent_merchant_days": reports.recent_merchant_days_job,
    "merchant_leaderboard": reports.merchant_leaderboard_job,
    "merchant_daily_enriched": reports.merchant_daily_enriched_job,
    "merchant_balance_by_day": reports.merchant_balance_by_day_job,
    "orphan_keys": reports.orphan_keys_job,
    "refund_link": reports.refund_link_job,
    "payment_velocity_features": reports.payment_velocity_features_job,
    "change_log_audit": history.change_log_audit_job,
    "refund_root_payment": reports.refund_root_payment_job,
    "refund_funding": reports.refund_funding_job,
    "merchant_level_shifts": reports.merchant_level_shifts_job,
    "metrics_by_any_level": reports.metrics_by_any_level_job,
    "conform_payments": etl.conform_payments_job,
    "constraint_check": etl.constraint_check_job,
    "load_star_schema": warehouse.load_star_schema_job,
    "date_dimension": warehouse.date_dimension_job,
    "normalize_merchants": warehouse.normalize_merchants_job,
    "warehouse_export": warehouse.warehouse_export_job,
    "clustered_fact_write": warehouse.clustered_fact_write_job,
    "clone_schema_for_dev": warehouse.clone_schema_for_dev_job,
    "payments_as_of": history.payments_as_of_job,
    "restore_payments_as_of": history.restore_payments_as_of_job,
    "scd2_merge": history.scd2_merge_job,
    "customer_history_replay": history.customer_history_replay_job,
    "customer_as_of": history.customer_as_of_job,
    "segment_revenue_as_of": history.segment_revenue_as_of_job,
    "fact_merge": history.fact_merge_job,
    "gateway_bad_payloads": gateway.gateway_bad_payloads_job,
    "gateway_payload_fields": gateway.gateway_payload_fields_job,
    "gateway_captured": gateway.gateway_captured_job,
    "gateway_payment_reconciliation": gateway.gateway_payment_reconciliation_job,
    "mask_email": governance.mask_email_job,
    "mask_pii": governance.mask_pii_job,
    "country_row_filter": governance.country_row_filter_job,
    "governed_customers": governance.governed_customers_job,
    "refund_rate_by_merchant_day": reports.refund_rate_by_merchant_day_job,
    "failure_reasons_by_merchant_day": metrics.failure_reasons_by_merchant_day_job,
    "gateway_payment_mismatches": gateway.gateway_payment_mismatches_job,
    "gateway_health_by_day": gateway.gateway_health_by_day_job,
    "captured_without_callback": gateway.captured_without_callback_job,
    "failed_payment_recovery": reports.failed_payment_recovery_job,
    "customer_retention_by_week": reports.customer_retention_by_week_job,
    "stream_late_events_by_day": metrics.stream_late_events_by_day_job,
}


def test_daily_totals_add_up(spark, odd):

    metrics_df = metrics.daily_merchant_metrics_job(spark, odd)
    captured = status_filter(read_source(spark, odd, "payments")).select("payment_id").distinct().count()
    assert metrics_df.agg(F.sum("txn_count")).first()[0] == captured
    by_currency = metrics_df.groupBy("payment_date", "merchant_id").agg(
        F.sum("amount_captured").alias("a"), F.sum("txn_count").alias("n")
    )
    volume = metrics.daily_merchant_volume_job(spark, odd)
    keys = ["payment_date", "merchant_id"]
    joined = volume.join(by_currency, [volume[k].eqNullSafe(by_currency[k]) for k in keys], "full_outer")
    assert joined.where(~F.col("a").eqNullSafe(F.col("amount_captured")) | ~F.col("n").eqNullSafe(F.col("txn_count"))).count() == 0
