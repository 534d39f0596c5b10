"""Tests for predictions on held-out events, district clustering and anomaly scoring."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from gigledger.models.anomalies import FACTORS, score_anomalies
from gigledger.models.districts import KM_PER_DEGREE, nightlife_districts
from gigledger.models.genres import genre_report, predict_genres
from gigledger.models.prices import predict_prices, price_report
from gigledger.models.sellouts import predict_sellouts, sellout_report
from gigledger.queries.quality_sql import QUALITY_ROW_FLAGS
from gigledger.queries.repair_sql import IN_CITY
from gigledger.sources.tables import read_table
from tests.brute_force import distinct_non_null
from tests.support import (
    QueryRun,
    assert_same_rows,
    make_df,
    load,
    collect_records,
    run_sql,
    parametrize_runs,
    collect_tuples,
)


def get_predictions(run: QueryRun, subset: str | None = None) -> list[dict]:
    """Return predictions joined with their event columns, optionally filtered to one subset."""
    events = {
        event["event_id"]: event for event in load(run.folder, "published_events")
    }
    rows = [{**events[row["event_id"]], **row} for row in collect_records(run.result)]
    return [row for row in rows if subset in (None, row["subset"])]


def compute_report(spark, run: QueryRun, report_fn) -> dict:
    events = read_table(spark, run.folder, "published_events")
    return report_fn(events, spark.createDataFrame(run.result)).first().asDict()


def assign_split(event: dict, is_labelled: object) -> str:
    return (
        ("train" if event["event_id"] % 5 else "held_out")
        if is_labelled
        else "unlabelled"
    )


@parametrize_runs("genre_predict", "large")
def test_genre_model_beats_most_frequent_baseline(spark, run):
    genre_counts = Counter(
        tag
        for row in get_predictions(run, "train")
        for tag in distinct_non_null(row["genre"])
    )
    [(top_genre, _)] = genre_counts.most_common(1)
    held_out = get_predictions(run, "held_out")
    model_accuracy = statistics.mean(
        row["predicted_genre"] in row["genre"] for row in held_out
    )
    baseline_accuracy = statistics.mean(top_genre in row["genre"] for row in held_out)
    assert model_accuracy >= baseline_accuracy + 0.2
    metrics = list(compute_report(spark, run, genre_report).values())
    assert metrics == pytest.approx([len(held_out), model_accuracy, baseline_accuracy])


@parametrize_runs("price_predict", "sample", "large")
def test_price_model_beats_median_baseline(spark, run):
    median = statistics.median(
        float(row["price_door"]) for row in get_predictions(run, "train")
    )
    held_out = get_predictions(run, "held_out")
    pairs = [(float(row["price_door"]), row["predicted_door"]) for row in held_out]
    model_mae = statistics.mean(abs(actual - predicted) for actual, predicted in pairs)
    baseline_mae = statistics.mean(abs(actual - median) for actual, _ in pairs)
    assert model_mae <= 0.8 * baseline_mae
    metrics = list(compute_report(spark, run, price_report).values())
    assert metrics == pytest.approx([len(pairs), model_mae, baseline_mae])


@parametrize_runs("sold_out_predict", "large")
def test_sellout_model_meets_auc_and_calibration_thresholds(spark, run):
    held_out = get_predictions(run, "held_out")
    probabilities = np.array([row["probability"] for row in held_out])
    sold_out = np.array([row["is_sold_out"] for row in held_out])
    auc = (
        np.sign(probabilities[sold_out, None] - probabilities[~sold_out]).mean() + 1
    ) / 2
    assert auc >= 0.68
    assert probabilities.mean() == pytest.approx(sold_out.mean(), abs=0.02)
    metrics = list(compute_report(spark, run, sellout_report).values())
    assert metrics == pytest.approx(
        [len(probabilities), auc, probabilities.mean(), sold_out.mean()], abs=1e-9
    )


@parametrize_runs("genre_predict", "odd")
def test_every_event_with_an_artist_gets_a_known_genre(run):
    rows = get_predictions(run)
    train_genres = {
        tag
        for row in rows
        if row["subset"] == "train"
        for tag in distinct_non_null(row["genre"])
    }
    events = load(run.folder, "published_events")
    assert len(rows) == sum(
        bool(distinct_non_null(event["lineup"])) for event in events
    )
    for row in rows:
        assert row["subset"] == assign_split(row, distinct_non_null(row["genre"]))
        assert row["predicted_genre"] in train_genres and 0 <= row["confidence"] <= 1


@parametrize_runs("price_predict", "odd")
def test_every_event_gets_a_positive_price(run):
    assert run.result.num_rows == len(load(run.folder, "published_events"))
    for row in get_predictions(run):
        assert row["subset"] == assign_split(row, (row["price_door"] or 0) > 0)
        assert 0 < row["predicted_door"] < 100


@parametrize_runs("sold_out_predict", "odd")
def test_every_event_gets_a_probability(run):
    assert run.result.num_rows == len(load(run.folder, "published_events"))
    for row in get_predictions(run):
        assert row["subset"] == assign_split(row, True) and 0 <= row["probability"] <= 1


@pytest.mark.parametrize(
    ("predict", "other_label"),
    [
        (predict_genres, {"genre": ["POLKA"]}),
        (predict_prices, {"price_door": Decimal(99), "price_presale": Decimal(99)}),
        (predict_sellouts, {"is_sold_out": True, "is_cancelled": True}),
    ],
    ids=["genres", "prices", "sellouts"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, folders, predict, other_label
):
    events = load(folders["odd"], "published_events")
    relabelled = [
        event if event["event_id"] % 5 else {**event, **other_label} for event in events
    ]
    original_predictions, relabelled_predictions = (
        predict(make_df(spark, "published_events", rows)).drop("subset")
        for rows in (events, relabelled)
    )
    assert_same_rows(original_predictions, collect_tuples(relabelled_predictions))


def test_genre_and_price_predictions_are_null_without_training_data(spark):
    event = {
        "event_id": 5,
        "lineup": ["VO"],
        "genre": ["DUB"],
        "price_door": Decimal(9),
    }
    events = make_df(spark, "published_events", [event])
    assert collect_tuples(predict_genres(events)) == [(5, "held_out", None, None)]
    assert collect_tuples(predict_prices(events)) == [(5, "held_out", None)]
    assert collect_tuples(predict_sellouts(events)) == [(5, "held_out", 0.5)]


def test_multi_genre_artist_prediction_uses_artist_history(spark):
    history = [{"lineup": ["VO"], "genre": [f"STYLE {n % 11}"]} for n in range(110)]
    history += [{"lineup": ["ZAR"], "genre": ["POLKA"]}] * 200
    train_events = [{**event, "event_id": 5 * n + 1} for n, event in enumerate(history)]
    events = make_df(
        spark, "published_events", [*train_events, {"event_id": 0, "lineup": ["VO"]}]
    )
    [prediction] = collect_records(predict_genres(events).filter("event_id = 0"))
    assert prediction["predicted_genre"] == "STYLE 0"
    assert prediction["confidence"] == pytest.approx(1 / 11)


def test_auc_distinguishes_nearly_equal_probabilities(spark):
    events = make_df(spark, "published_events", [{"is_sold_out": True}, {}])
    rows = [(1, "held_out", 0.5 + 1e-12), (2, "held_out", 0.5)]
    predictions = spark.createDataFrame(rows, ["event_id", "subset", "probability"])
    assert sellout_report(events, predictions).first().area_under_curve == 1


def test_single_training_price_is_predicted_for_all_events(spark):
    events = make_df(spark, "published_events", [{"price_door": Decimal(9)}, {}])
    assert_same_rows(
        predict_prices(events), [(1, "train", 9.0), (2, "unlabelled", 9.0)]
    )


@parametrize_runs("nightlife_districts", "sample", "large", "odd")
def test_district_clusters_are_compact_and_converged(run):
    in_city_sql = (
        f"SELECT latitude, longitude, count(*) FROM published_events WHERE {IN_CITY}"
    )
    expected = run_sql(f"{in_city_sql} GROUP BY ALL", run.folder)
    assert_same_rows(
        collect_tuples(run.result.select(range(3))), collect_tuples(expected)
    )

    rows = np.array(collect_tuples(run.result))
    points = rows[:, :2] * KM_PER_DEGREE
    assigned_centroids = rows[:, 4:] * KM_PER_DEGREE
    weights, districts = rows[:, 2], rows[:, 3]
    centroids = np.unique(assigned_centroids, axis=0)
    assert set(districts) == set(range(12)) and len(centroids) == 12

    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert np.allclose(
        distances, np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    for mask in (districts == district for district in range(12)):
        mean = np.average(points[mask], axis=0, weights=weights[mask])
        assert np.linalg.norm(mean - assigned_centroids[mask][0]) <= 0.1
    global_mean_distances = np.linalg.norm(
        points - np.average(points, axis=0, weights=weights), axis=1
    )
    assert weights @ distances**2 <= 0.12 * (weights @ global_mean_distances**2)


def test_each_point_is_a_centroid_with_fewer_points_than_clusters(spark):
    points = [{"latitude": 52.37 + n * 1e-6, "longitude": 4.9} for n in (0, 1, 1, 1, 2)]
    rows = collect_records(
        nightlife_districts(make_df(spark, "published_events", points))
    )
    assert sorted(row["district"] for row in rows) == [0, 1, 2]
    assert all(row["centre_latitude"] == row["latitude"] for row in rows)


@parametrize_runs("listing_anomaly_scores", "sample", "odd")
def test_anomaly_scores_are_finite_and_cover_exactly_the_accurate_events(run):
    flags = collect_records(run_sql(QUALITY_ROW_FLAGS, run.folder))
    accurate_ids = [
        row["event_id"] for row in flags if set(row["failed_rules"]) <= {20, 21}
    ]
    assert sorted(run.result["event_id"].to_pylist()) == sorted(accurate_ids)
    assert np.isfinite(run.result["anomaly_score"]).all()
    assert set(run.result["main_factor"].to_pylist()) <= set(FACTORS)


@parametrize_runs("listing_anomaly_scores", "large")
def test_univariate_outliers_do_not_dominate_top_anomalies(run):
    events = {
        event["event_id"]: event for event in load(run.folder, "published_events")
    }
    top_anomalies = collect_records(
        run.result.sort_by([("anomaly_score", "descending")])[:100]
    )
    capacities = [events[row["event_id"]]["capacity"] or 0 for row in top_anomalies]
    durations = [
        events[row["event_id"]]["event_duration_min"] or 0 for row in top_anomalies
    ]
    assert (
        sum(capacity > 100_000 for capacity in capacities)
        + sum(duration > 10_000 for duration in durations)
        < 20
    )
    assert any("price" in row["main_factor"] for row in top_anomalies)


def test_price_outlier_for_venue_has_highest_anomaly_score(spark):
    rng = random.Random(9)

    def make_event(address: str, capacity: int, price: int) -> dict:
        return {
            "edition": 2019,
            "address": address,
            "capacity": round(capacity * rng.uniform(0.9, 1.1)),
            "price_door": Decimal(price + rng.randrange(3)),
        }

    events = [
        make_event(*venue)
        for venue in [("Cellar 1", 100, 8), ("Arena 2", 9000, 60)] * 100
    ]
    events.append(make_event("Cellar 1", 100, 60))
    scores = score_anomalies(make_df(spark, "published_events", events))
    top_anomaly = max(collect_records(scores), key=lambda row: row["anomaly_score"])
    assert (top_anomaly["event_id"], top_anomaly["main_factor"]) == (
        201,
        "price_for_venue",
    )
