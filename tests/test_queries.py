"""Tests that compare query results with reference SQL, excluding approximate columns."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.hostile_export import write_export
from tests.support import assert_matches_sql
from tripmart import sql
from tripmart.queries import QUERIES

STATEMENTS = {}
for package in ("plans", "quality", "reports", "streaming"):
    STATEMENTS |= sql.load_statements(f"tripmart.{package}")
for package in ("models", "reports"):
    STATEMENTS |= sql.load_statements(f"tripmart.{package}", "sql/exact_part")

# Columns that the reference SQL cannot reproduce. Their accuracy is tested separately.
APPROXIMATE_COLUMNS = {
    "approx_distinct_vehicles": ["vehicles"],
    "approx_duration_quantiles": ["p50_minutes", "p90_minutes", "p99_minutes"],
    "interruption_risk_model": ["risk"],
    "line_profile_clusters": ["cluster", "distance"],
    "line_trips_forecast": ["forecast_trips"],
    "missing_company_model": ["predicted_company"],
    "trip_anomaly_scores": ["score", "oddest", "suspect", "position"],
    "trip_duration_model": ["predicted_minutes"],
}
# With no input file or run, these queries raise instead of returning an empty result.
QUERIES_REQUIRING_INPUT = {
    *(
        name
        for name in STATEMENTS
        if name.startswith("bronze_") and name != "bronze_zone_cleanup"
    ),
    "csv_ingest_by_header",
    "curate_trip_history",
    "latest_snapshot_scan",
    "refresh_all_layers",
    "refresh_bronze_layer",
    "refresh_existing_lake",
    "refresh_reconciliation",
}


def write_empty_export(source_dir, output_dir):
    for table_path in source_dir.glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return output_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently and yield futures keyed by (query, export).

    On small data a single query leaves most cores idle. Running concurrently also verifies that
    queries sharing a session stay isolated, even though their scratch lakes use the same catalog
    names. The hostile export runs with broadcast joins disabled to exercise the large-data path.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    hostile_dir = write_export(tmp_path_factory.mktemp("hostile"))
    exports = {
        "sample": (spark, data_dir / "sf0.001"),
        "hostile": (no_broadcast_session, hostile_dir),
        "empty": (
            spark,
            write_empty_export(hostile_dir, tmp_path_factory.mktemp("empty")),
        ),
    }

    def compare_with_sql(name, export):
        session, export_dir = exports[export]
        exact_df = QUERIES[name](session, str(export_dir)).drop(
            *APPROXIMATE_COLUMNS.get(name, ())
        )
        assert_matches_sql(exact_df, STATEMENTS[name], export_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, export):
    if export == "empty" and name in QUERIES_REQUIRING_INPUT:
        assert isinstance(
            comparisons[name, export].exception(), (FileNotFoundError, LookupError)
        )
    else:
        comparisons[name, export].result()
