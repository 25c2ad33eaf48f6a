"""Check models against brute force where the solution is unique, otherwise on holdout trips."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabstand.models import (
    anomaly,
    clusters,
    duration,
    fare,
    forecast,
    huber,
    robust,
    solo,
)
from cabstand.models.factors import FactorModel
from cabstand.plans import models
from cabstand.plans.catalog import with_shared_views
from cabstand.schema import GREEN, YELLOW
from cabstand.sources.tables import read_trips, read_zones
from tests.building import make_clean_df, trip, zone_table
from tests.comparing import assert_matches_sql, assert_rows, query_rows, rows

HOLDOUT_FILTER = "pickup_ts >= '2023-11-01'"


def reference_sigma_clip(ratios: list[float]) -> tuple:
    """Apply sigma clipping with exact fractions to avoid rounding errors at the threshold."""
    inliers, history = Counter(map(Fraction, ratios)), []
    while not history or history[-1][0] != inliers.total():
        count = inliers.total()
        mean = sum(value * freq for value, freq in inliers.items()) / count
        variance = (
            sum((value - mean) ** 2 * freq for value, freq in inliers.items()) / count
        )
        stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
        history.append((count, float(mean), float(stddev)))
        inliers = Counter(
            {v: freq for v, freq in inliers.items() if (v - mean) ** 2 <= 9 * variance}
        )
    return *history[0][:2], *history[-1], len(history) - 1


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_clipped_mean_matches_exact_arithmetic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT service_color, list(fare_per_mile) FROM trips WHERE trip_distance > 0 GROUP BY 1
    """
    expected = [
        (service, *reference_sigma_clip(ratios))
        for service, ratios in query_rows(query, data_dir)
    ]
    assert_rows(models.fare_per_mile_clipped_mean(spark, data_dir), expected)


@pytest.mark.parametrize(
    "ratios",
    [
        pytest.param([0.1] * 7, id="constant"),
        pytest.param([0.1] * 9 + [0.7], id="exactly on the limit"),
        pytest.param([0.1] * 10 + [0.7], id="just beyond the limit"),
        pytest.param([5.0, 6.0, 7.0] * 9 + [1e15], id="huge outlier"),
        pytest.param([5.0, 6.0, 7.0] * 9 + [1e200], id="too large to square"),
        pytest.param([1e9, 1e9 + 1, 1e9 + 2] * 9 + [0.0], id="far from zero"),
    ],
)
def test_clipped_mean_handles_numerical_edge_cases(spark, ratios):
    trips = make_clean_df(
        spark, [trip(trip_distance=1.0, fare_amount=ratio) for ratio in ratios]
    )
    assert_rows(
        robust.fare_per_mile_clipped_mean(trips),
        [(YELLOW, *reference_sigma_clip(ratios))],
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_robust_regression_minimizes_huber_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT service_color, list(trip_distance), list(secs) FROM trips
        WHERE trip_distance < 100 GROUP BY 1
    """
    expected = []
    for service, miles, secs in query_rows(query, data_dir):
        design_matrix = np.column_stack([np.ones(len(miles)), miles])
        coefs = np.zeros(2)
        secs = np.array(secs)
        for _ in range(1000):
            weighted = design_matrix.T / np.maximum(
                np.abs(secs - design_matrix @ coefs), 300
            )
            coefs = np.linalg.solve(weighted @ design_matrix, weighted @ secs)
        expected.append((service, len(secs), *coefs.tolist()))
    assert_rows(models.robust_duration_line(spark, data_dir), expected, tolerance=1e-7)


def test_robust_regression_requires_two_distinct_distances(spark):
    two_points = [trip(trip_distance=1.0, secs=10**8), trip(trip_distance=3.0, secs=0)]
    fits = robust.robust_duration_line(
        make_clean_df(spark, two_points, [trip(), trip(secs=900)])
    )
    assert_rows(fits, [(YELLOW, 2, 1.5e8, -5e7), (GREEN, 2, None, None)])


def training_median(column: str, data_dir: str) -> float:
    query = (
        f"SELECT median({column}) FROM trips WHERE plausible AND NOT {HOLDOUT_FILTER}"
    )
    return query_rows(query, data_dir)[0][0]


def test_duration_model_error_is_at_most_half_of_median_baseline(spark, medium_tables):
    result = models.trip_duration_model(spark, medium_tables)
    holdout_sql = f"""
        SELECT service_color, pickup_ts, pulocationid, dolocationid, trip_distance,
            secs AS trip_duration_secs
        FROM trips WHERE plausible AND {HOLDOUT_FILTER}
    """
    assert_matches_sql(
        result.drop("predicted_secs"), with_shared_views(holdout_sql), medium_tables
    )
    actual, predicted = np.array(
        rows(result.select("trip_duration_secs", "predicted_secs"))
    ).T
    baseline_error = np.abs(actual - training_median("secs", medium_tables)).mean()
    assert np.abs(actual - predicted).mean() <= 0.5 * baseline_error


def test_fare_model_error_is_at_most_quarter_of_median_baseline(spark, medium_tables):
    result = models.fare_model(spark, medium_tables)
    actual, predicted, residuals = np.array([row[-3:] for row in rows(result)]).T
    count = query_rows(
        f"SELECT count(*) FROM trips WHERE plausible AND {HOLDOUT_FILTER}",
        medium_tables,
    )
    assert len(actual) == count[0][0] and np.allclose(residuals, actual - predicted)
    baseline_error = np.median(
        np.abs(actual - training_median("fare_amount", medium_tables))
    )
    assert np.median(np.abs(residuals)) <= 0.25 * baseline_error


def test_saved_fare_model_predicts_metered_and_flat_fares_despite_outliers(
    spark, zones, tmp_path
):
    rng = random.Random(1)
    features = [
        (rng.randrange(1, 40) / 4, 60 * rng.randrange(2, 50)) for _ in range(400)
    ]
    metered = [
        trip(secs=s, trip_distance=d, fare_amount=3 + 2 * d + s / 120)
        for d, s in features
    ]
    airport_trips = [
        row | {"pulocationid": 3, "fare_amount": 70.0} for row in metered[:8]
    ]
    overcharged = [
        trip(fare_amount=amount) for amount in (90.0, 9e4, 9e4, 1e308, 1e308)
    ]
    model = fare.fit_fare_model(
        make_clean_df(spark, metered + airport_trips + overcharged), zones
    )
    model.save(spark, str(tmp_path))
    model = fare.FareModel.load(spark, str(tmp_path))
    holdout = [
        trip(pulocationid=zone, dolocationid=1, fare_amount=500.0)
        for zone in (1, 3, None)
    ]
    predictions = fare.predict_fare(model, make_clean_df(spark, holdout), zones)
    expected = [(1, 12.0), (3, 70.0), (None, 12.0)]
    assert_rows(
        predictions.select("pulocationid", "expected_fare"), expected, tolerance=0.02
    )


def test_solo_probabilities_meet_auc_and_calibration_targets(spark, medium_tables):
    result = models.solo_trip_model(spark, medium_tables)
    query = f"""
        SELECT service_color, pickup_ts, pulocationid, dolocationid, passenger_count
        FROM trips WHERE {HOLDOUT_FILTER} OR passenger_count IS NULL
    """
    assert_matches_sql(
        result.drop("solo_probability"), with_shared_views(query), medium_tables
    )
    passengers, probabilities = np.array(
        [row[-2:] for row in rows(result) if row[-2] is not None]
    ).T
    is_solo = passengers == 1
    mean_rank = pd.Series(probabilities).rank()[is_solo].mean()
    assert (mean_rank - (is_solo.sum() + 1) / 2) / (~is_solo).sum() >= 0.65
    assert probabilities.mean() == pytest.approx(is_solo.mean(), abs=0.03)


def test_factor_model_save_load_round_trip(spark, awkward_tables, zones, tmp_path):
    model = duration.fit_duration_model(read_trips(spark, awkward_tables), zones)
    model.save(spark, str(tmp_path / "duration.json"))
    assert FactorModel.load(spark, str(tmp_path / "duration.json")) == model


parametrize_models = pytest.mark.parametrize(
    ("fit", "predict", "column", "limit"),
    [
        (duration.fit_duration_model, duration.predict_duration, "predicted_secs", 1e6),
        (fare.fit_fare_model, fare.predict_fare, "expected_fare", 1e4),
        (solo.fit_solo_model, solo.predict_solo, "solo_probability", 1),
    ],
    ids=["duration", "fare", "solo"],
)


@parametrize_models
def test_predictions_are_independent_of_row_order_and_label(
    spark, awkward_tables, zones, fit, predict, column, limit
):
    trips = read_trips(spark, awkward_tables)
    labels = {"predicted_secs": "secs", "expected_fare": "fare_amount"}
    label = labels.get(column, "passenger_count")
    baseline, perturbed = (
        rows(
            predict(
                fit(train_df, zones), make_clean_df(spark, [holdout]), zones
            ).select(column)
        )
        for train_df, holdout in (
            (trips, trip()),
            (trips.repartition(5), trip(**{label: 7})),
        )
    )
    assert_rows(baseline, perturbed)
    assert 0 < baseline[0][0] < limit


@parametrize_models
@pytest.mark.parametrize(
    "training", [[], [trip()] * 3], ids=["no trips", "equal trips"]
)
def test_predictions_stay_in_range_with_degenerate_training_data(
    spark, zones, training, fit, predict, column, limit
):
    unseen = [
        trip(pulocationid=zone, dolocationid=zone) for zone in (None, -9, 999, 2**62)
    ]
    scored = predict(
        fit(make_clean_df(spark, training), zones),
        make_clean_df(spark, green=unseen),
        zones,
    )
    assert [0 <= value <= limit for (value,) in rows(scored.select(column))] == [
        True
    ] * 4


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter(
        query_rows("SELECT pulocationid, pickup_date FROM trips", data_dir)
    )
    result = rows(models.zone_demand_forecast(spark, data_dir))
    assert (
        len({row[:2] for row in result})
        == len(result)
        == read_zones(spark, data_dir).count() * 14
    )
    for zone, day, actual, naive, _ in result:
        same_weekday = date(2023, 11, 24) + timedelta((day.day - 1) % 7)
        assert (actual, naive) == (counts[zone, day], counts[zone, same_weekday])
    actual, naive, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(actual - naive)


def test_forecast_ignores_future_data_and_is_robust_to_outliers(spark, zones):
    days = [datetime(2023, 1, 1) + timedelta(offset) for offset in range(334)]
    history = [trip(str(day)) for day in days] * 2 + [trip("2023-11-20 10:00:00")] * 400
    baseline, with_future_data = (
        rows(
            forecast.zone_demand_forecast(make_clean_df(spark, trips), zones).drop(
                "trip_count"
            )
        )
        for trips in (history, history + [trip("2023-12-03 10:00:00")] * 50)
    )
    assert_rows(baseline, with_future_data)
    assert all(2 <= row[-1] < 3.5 if row[0] == 1 else row[-1] == 0 for row in baseline)


def test_clusters_converge_and_explain_most_variance(spark, large_tables):
    hourly = defaultdict(lambda: np.zeros(24))
    query = """
        SELECT locationid, hour(pickup_ts), count(*)
        FROM trips JOIN zone_lookup ON pulocationid = locationid GROUP BY ALL
    """
    for zone, hour, count in query_rows(query, large_tables):
        hourly[zone][hour] = count
    result = sorted(rows(models.zone_demand_clusters(spark, large_tables)))
    zone_stats = [
        (zone, counts.sum(), counts.argmax()) for zone, counts in sorted(hourly.items())
    ]
    assert [row[:3] for row in result] == [row for row in zone_stats if row[1] >= 50]

    zone_ids, labels = np.array([(row[0], row[3]) for row in result]).T
    profiles = np.array([hourly[zone] / hourly[zone].sum() for zone in zone_ids])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assert len(centroids) == 4 and all(
        zone_ids[labels == label].min() == label for label in centroids
    )
    distances = np.min(
        [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
    )
    assert [row[4] for row in result] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("peaks", "expected"),
    [
        ([8, 8, 8], [1, 1, 1]),
        ([8, 20, 8], [1, 2, 1]),
        ([1, 2, 3, 3, 4], [1, 2, 3, 3, 5]),
    ],
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, zones, peaks, expected):
    trips = [
        trip(f"2023-01-02 {hour:02}:00:00", pulocationid=z)
        for z, hour in enumerate(peaks, 1)
    ]
    result = clusters.zone_demand_clusters(
        make_clean_df(spark, trips), zones, min_trips=1
    )
    assert [row[3] for row in sorted(rows(result))] == expected


def test_injected_anomalies_score_in_top_two_percent_with_correct_reason(
    spark, medium_tables
):
    trips = read_trips(spark, medium_tables).withColumn(
        "planted", F.lit(None).cast("string")
    )
    normal_df = trips.where(
        "trip_distance = 2 AND fare_amount BETWEEN 11 AND 15"
    ).limit(1)
    normal_df = spark.createDataFrame(normal_df.toArrow())
    anomalies = {
        "fare": {"fare_amount": F.lit(900.0)},
        "duration": {"dropoff_ts": F.expr("pickup_ts + INTERVAL 5 HOURS")},
        "distance": {"trip_distance": F.lit(700.0)},
    }
    for reason, overrides in anomalies.items():
        trips = trips.union(
            normal_df.withColumns(overrides | {"planted": F.lit(reason)})
        )
    scored = anomaly.score_trips(trips, read_zones(spark, medium_tables))
    result = rows(scored.select("planted", "main_reason", "anomaly_score"))
    assert len(result) == trips.count()
    threshold = np.quantile([score for _, _, score in result], 0.98)
    injected = {row[0]: (row[1], row[2] > threshold) for row in result if row[0]}
    assert injected == {reason: (reason, True) for reason in anomalies}


def test_rule_based_outliers_score_in_top_five_percent(spark, medium_tables):
    scored = models.trip_anomaly_scores(spark, medium_tables).toArrow().to_pandas()
    hours = (scored.dropoff_ts - scored.pickup_ts).dt.total_seconds() / 3600
    is_overpriced = (scored.fare_amount > 50) & (scored.trip_distance < 1)
    is_outlier = (
        is_overpriced | (hours < 0) | (hours >= 10) | (scored.trip_distance >= 100)
    )
    assert scored.anomaly_score.rank(pct=True)[is_outlier].min() > 0.95


def test_anomaly_score_increases_with_deviation_for_equally_rare_fares(spark, zones):
    fares = [10.0, 30.0, 900.0, 1.7e308]
    trips = make_clean_df(
        spark, [trip()] * 20 + [trip(fare_amount=amount) for amount in fares]
    )
    scores = dict(
        rows(anomaly.score_trips(trips, zones).select("fare_amount", "anomaly_score"))
    )
    assert scores[10.0] == 0 < scores[30.0] < scores[900.0] < scores[1.7e308]


def test_anomaly_scores_are_finite_for_all_edge_case_trips(spark, awkward_tables):
    scores = rows(
        models.trip_anomaly_scores(spark, awkward_tables).select("anomaly_score")
    )
    assert len(scores) == read_trips(spark, awkward_tables).count()
    assert all(0 <= score < 100 for (score,) in scores)


def test_saved_model_preserves_per_zone_effects_with_large_lookup(spark, tmp_path):
    zones = spark.createDataFrame(
        zone_table([(n, "", "", "") for n in (*range(999), 2**40)])
    )
    passengers = {1: [1, 1], 301: [2, 2], 2**40: [1, 2]}
    trips = [
        trip(pulocationid=zone, passenger_count=n)
        for zone in passengers
        for n in passengers[zone]
    ]
    solo.fit_solo_model(make_clean_df(spark, trips * 100), zones).save(
        spark, f"{tmp_path}/solo.json"
    )
    model = FactorModel.load(spark, f"{tmp_path}/solo.json")
    scored = solo.predict_solo(model, make_clean_df(spark, trips), zones)
    probabilities = dict(rows(scored.select("pulocationid", "solo_probability")))
    assert probabilities == pytest.approx({1: 1.0, 301: 0.0, 2**40: 0.5}, abs=0.1)


def test_fit_huber_raises_when_not_converged(spark):
    points = spark.range(50).selectExpr(
        "'a' AS g", "id AS x", "id * id AS y", "1 AS trip_count"
    )
    with pytest.raises(huber.ConvergenceError, match="2 passes"):
        huber.fit_huber(points, "g", ["a"], ["x"], "y", threshold=1.0, max_passes=2)
