"""Test model accuracy on held-out days and behaviour on edge cases."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    collect_multiset,
    make_company_df,
    open_export_database,
    collect_dicts,
    make_trip_log_df,
)
from tripmart import sql
from tripmart.models import (
    anomalies,
    attribution,
    forecast,
    line_profiles,
    queries,
    trip_outcomes,
)

FIRST_DAY = queries.FIRST_DAY
TRIP_BEFORE = {"viagem": "20/08/2025", "linha": "A", "veiculo": "1"}
TRIP_BEFORE |= {"saida": "08:00", "chegada": "08:30"}
TRIP_AFTER = TRIP_BEFORE | {"viagem": "03/09/2025"}


def table(df):
    return df.toArrow().to_pandas()


def run_sql(export_dir, query):
    with open_export_database(export_dir) as conn:
        return conn.execute(sql.expand_statement(query)).fetchall()


def test_duration_model_halves_mean_baseline_error(spark, data_dir):
    export_dir = data_dir / "sf0.01"
    scored_rows = queries.trip_duration_model(spark, str(export_dir)).collect()
    predictions = {
        (row.linha, row.day, row.hour): row.predicted_minutes for row in scored_rows
    }
    trips = run_sql(
        export_dir,
        """SELECT linha, day, departure // 60, minutes FROM trip
           WHERE linha IS NOT NULL AND day IS NOT NULL AND ocorrencia IS NULL AND minutes > 0""",
    )
    holdout_trips = [trip for trip in trips if trip[1] >= FIRST_DAY]
    train_mean = np.mean([trip[3] for trip in trips if trip[1] < FIRST_DAY])

    assert len(scored_rows) == len({trip[:3] for trip in holdout_trips})
    actual_total = sum(row.trips * row.actual_minutes for row in scored_rows)
    assert actual_total == pytest.approx(sum(trip[3] for trip in holdout_trips))
    absolute_error = sum(abs(predictions[trip[:3]] - trip[3]) for trip in holdout_trips)
    assert absolute_error <= 0.5 * sum(
        abs(train_mean - trip[3]) for trip in holdout_trips
    )


def test_risk_model_meets_auc_threshold(spark, data_dir):
    scored_pdf = table(queries.interruption_risk_model(spark, str(data_dir / "sf0.01")))
    assert scored_pdf.risk.between(0, 1).all()
    by_risk_pdf = scored_pdf.groupby("risk")[["trips", "failed"]].sum()
    negatives = by_risk_pdf.trips - by_risk_pdf.failed
    concordant_pairs = (by_risk_pdf.failed * (negatives.cumsum() - negatives / 2)).sum()
    assert concordant_pairs / (by_risk_pdf.failed.sum() * negatives.sum()) >= 0.65


def test_forecast_outperforms_previous_month_daily_mean(spark, data_dir):
    export_dir = data_dir / "sf0.1"
    forecast_pdf = table(queries.line_trips_forecast(spark, str(export_dir)))
    baseline_query = (
        "SELECT linha, count(*) / 31 FROM trip WHERE month = '2025-08-01' GROUP BY 1"
    )
    baseline = forecast_pdf.linha.map(dict(run_sql(export_dir, baseline_query))).fillna(
        0
    )
    assert (forecast_pdf.groupby("linha").day.nunique() == 30).all() and (
        forecast_pdf.forecast_trips >= 0
    ).all()
    mse = ((forecast_pdf.forecast_trips - forecast_pdf.actual_trips) ** 2).mean()
    assert mse <= 0.8 * ((baseline - forecast_pdf.actual_trips) ** 2).mean()


def test_company_inference_meets_accuracy_threshold(spark, data_dir):
    scored_pdf = table(queries.missing_company_model(spark, str(data_dir / "sf0.01")))
    labelled_pdf = scored_pdf[scored_pdf.codigo_empresa != "UNKNOWN"]
    correct_pdf = labelled_pdf[
        labelled_pdf.codigo_empresa == labelled_pdf.predicted_company
    ]
    assert scored_pdf.predicted_company.notna().all()
    assert correct_pdf.trips.sum() >= 0.85 * labelled_pdf.trips.sum()


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    export_dir = data_dir / "sf0.01"
    lines_pdf = table(queries.line_profile_clusters(spark, str(export_dir)))
    counts = np.zeros((len(lines_pdf), 24))
    line_index = {line: position for position, line in enumerate(lines_pdf.linha)}
    for line, hour in run_sql(
        export_dir, "SELECT linha, departure // 60 FROM trip WHERE departure >= 0"
    ):
        if line in line_index:
            counts[line_index[line], hour] += 1
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[lines_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert (lines_pdf.trips == counts.sum(axis=1)).all() and (
        lines_pdf.peak_hour == counts.argmax(1)
    ).all()
    assert np.allclose(
        lines_pdf.distance, distances[lines_pdf.index, lines_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == lines_pdf.cluster).mean() >= 0.95
    assert (lines_pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_holdout_trips_do_not_leak_into_predictions(spark):
    train_trips = [
        TRIP_BEFORE,
        TRIP_BEFORE | {"ocorrencia": "VN"},
        {"viagem": "31/02/2025"},
        {},
    ]
    holdout_trips = [
        TRIP_AFTER | {"chegada": "20:00"},
        TRIP_AFTER | {"linha": "new", "veiculo": "new"},
    ] * 5
    trips_df = make_trip_log_df(spark, train_trips + holdout_trips)
    durations = collect_dicts(trip_outcomes.predict_trip_durations(trips_df, FIRST_DAY))
    assert [row["predicted_minutes"] for row in durations] == pytest.approx([30, 30])
    risks = collect_dicts(trip_outcomes.predict_failure_risks(trips_df, FIRST_DAY))
    assert [row["risk"] for row in risks] == pytest.approx([0.5, 0.5])


def test_no_predictions_without_training_data(spark):
    trips_df = make_trip_log_df(spark, [TRIP_AFTER])
    companies_df = make_company_df(spark, ("1", "Alfa"))
    assert (
        trip_outcomes.predict_trip_durations(trips_df, FIRST_DAY)
        .first()
        .predicted_minutes
        is None
    )
    assert trip_outcomes.predict_failure_risks(trips_df, FIRST_DAY).first().risk is None
    assert (
        attribution.infer_companies(trips_df, companies_df, FIRST_DAY)
        .first()
        .predicted_company
        is None
    )
    assert forecast.forecast_daily_trips(trips_df, FIRST_DAY).isEmpty()
    assert line_profiles.cluster_lines(trips_df).isEmpty()


def test_forecast_captures_weekly_seasonality_despite_outlier_date(spark):
    days = [FIRST_DAY - timedelta(offset) for offset in range(1, 211)]
    trips = [
        TRIP_BEFORE | {"viagem": f"{day:%d/%m/%Y}"} for day in days if day.weekday() < 5
    ] * 10
    trips_df = make_trip_log_df(
        spark, [*trips, TRIP_BEFORE | {"viagem": "01/01/0025"}, *[TRIP_AFTER] * 99]
    )
    for row in forecast.forecast_daily_trips(trips_df, FIRST_DAY, days=7).collect():
        assert row.forecast_trips == pytest.approx(
            10 if row.day.weekday() < 5 else 0, abs=0.3
        )
        assert row.actual_trips == (99 if row.day == date(2025, 9, 3) else 0)


def test_company_inference_prefers_vehicle_then_line_and_month(spark):
    def make_trip(day, line, vehicle, company):
        return dict(
            viagem=f"{day}/2025", linha=line, veiculo=vehicle, empresa_operadora=company
        )

    train_trips = [make_trip("10/01", "A", "a", "1")] * 3 + [
        make_trip("10/08", "A", "b", "2")
    ]
    expected_companies = {
        ("05/09", "A", "a"): "1",
        ("06/09", "A", None): "2",
        ("07/01", "A", "new"): "1",
        ("99/99", "new", "b"): "2",
        ("08/09", None, None): "1",
    }
    trips_df = make_trip_log_df(
        spark, train_trips + [make_trip(*trip, "x") for trip in expected_companies]
    )
    companies_df = make_company_df(spark, ("1", "Alfa"), ("2", "Beta"))
    inferred_df = attribution.infer_companies(trips_df, companies_df, FIRST_DAY)
    expected = [(*trip[1:], company) for trip, company in expected_companies.items()]
    assert collect_multiset(
        inferred_df.select("linha", "veiculo", "predicted_company")
    ) == collect_multiset(expected)


def test_identical_profiles_share_cluster_when_fewer_profiles_than_clusters(spark):
    departures = {
        "A": ["08:00"] * 50,
        "B": ["08:59"] * 70,
        "C": ["23:00", "01:00"] * 25,
    }
    departures["too rare"] = ["08:00"] * 49
    trips = [
        {"linha": line, "saida": time}
        for line in departures
        for time in departures[line]
    ]
    clustered_df = line_profiles.cluster_lines(make_trip_log_df(spark, trips))
    by_line = {row.linha: row for row in clustered_df.collect()}
    assert by_line["A"].cluster == by_line["B"].cluster != by_line["C"].cluster
    assert {line: (row.peak_hour, row.distance) for line, row in by_line.items()} == {
        "A": (8, 0),
        "B": (8, 0),
        "C": (1, 0),
    }


def test_injected_anomalies_are_flagged_and_ranked_by_score(spark):
    def make_trip(vehicle, line, minutes, metres, riders):
        arrival = f"{minutes // 60:02d}:{minutes % 60:02d}"
        measures = {
            "chegada": arrival,
            "extensao": str(metres),
            "total_usuarios": str(riders),
        }
        return {"veiculo": vehicle, "linha": line, "saida": "00:00", **measures}

    normal_trips = [
        make_trip("normal", "short", 18 + n % 5, 5000, 10 + n % 20) for n in range(40)
    ]
    normal_trips += [
        make_trip("normal", "long", 110 + n % 20, 40000, 30 + n) for n in range(40)
    ]
    anomalous_trips = [
        make_trip("hours late", "short", 120, 5000, 20),
        make_trip("no distance", "long", 120, 0, 50),
        make_trip("overfull", "short", 20, 5000, 9000),
        make_trip("too fast", "long", 74, 58000, 50),
    ]
    edge_cases = [
        {"veiculo": "normal", "linha": "short"},
        anomalous_trips[0] | {"ocorrencia": "VI"},
        {},
    ]
    scored_rows = anomalies.score_anomalies(
        make_trip_log_df(spark, normal_trips + anomalous_trips + edge_cases)
    ).collect()

    assert len(scored_rows) == len(normal_trips) + len(anomalous_trips) + 1
    assert {row.veiculo: row.oddest for row in scored_rows if row.suspect} == {
        "hours late": "duration",
        "no distance": "distance",
        "overfull": "riders",
        "too fast": "speed",
    }
    assert all(
        row.position == 1 + sum(other.score > row.score for other in scored_rows)
        for row in scored_rows
    )
