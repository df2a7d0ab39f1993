"""Each stateless query equals its reference SQL on the dirty sample and the smallest scale."""

import pytest

from tests.compare import assert_same_rows, data_dir, duckdb_rows
from tripstack.jobs import exports, health, history, layers, mart, reports, tlc, trips

ROUNDED = {"daily_zone_trip_metrics", "gold_daily_zone_rounded", "daily_zone_mart_full",
           "daily_zone_mart_incremental"}

JOBS = [
    (trips, ["coerce_trip_records", "clean_trips", "admit_batches", "daily_zone_trip_metrics", "silver_upsert",
             "affected_dates", "gold_refresh_for_dates", "upsert_accounting"]),
    (reports, ["gold_daily_zone", "gold_daily_zone_rounded", "operations_overview", "monthly_overview",
               "daily_patterns", "zone_performance", "top_zones", "latest_gold_rows", "silver_operations_overview",
               "baseline_quality_checks", "cross_layer_quality_checks", "quality_gate"]),
    (mart, ["staging_trips", "daily_zone_mart_full", "mart_lookback_rows", "daily_zone_mart_incremental",
            "mart_column_tests", "mart_grain_test", "silver_duplicate_ids", "mart_refresh_drift"]),
    (health, ["batch_accounting", "snapshot_profile", "snapshot_reconciliation", "data_freshness",
              "run_freshness", "quality_pass_rate", "quality_detail", "quality_rollup", "latest_attempt",
              "audit_validation", "quality_history"]),
    (exports, ["report_export"]),
    (history, ["trip_history", "delivery_lateness", "gold_restatements", "trip_quarantine"]),
    (layers, ["ordered_layers", "partition_check_stats", "conformed_zone_metrics", "zone_demand_gaps"]),
    (tlc, ["tlc_source_month", "tlc_trip_key", "tlc_silver_candidates", "tlc_bronze_ingest"]),
]
CASES = [(m, n) for m, names in JOBS for n in names]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, module, name, dataset):
    tables = data_dir(dataset)
    got = getattr(module, name)(spark, tables)
    expected = duckdb_rows(tables, getattr(module, name.upper() + "_SQL"))
    # Rounded outputs may sit on a decimal tie; allow one unit in the last kept place.
    assert_same_rows(got, expected, rounded_places=2 if name in ROUNDED else None)


def test_health_report_is_one_nested_record(spark):
    rows = health.health_report(spark, data_dir("odd")).collect()
    assert len(rows) == 1
    r = rows[0]
    # The dirty sample holds duplicate keys, so the report must flag them.
    assert r["status"] == "failing"
    assert "key_repeated" in {f["rule"] for f in r["findings"]}
    assert r["layers"]["silver_duplicate_trip_ids"] > 0
