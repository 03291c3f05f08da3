"""Model tests: holdout accuracy, target leakage and edge-case input."""

import math

import numpy as np
import pandas as pd
import pytest

from kerbside.expected_sql import load_reference_sql
from kerbside.models import queries, segments, tariffs
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.made_up import (
    make_edge_case_tables,
    make_bronze_df,
    bronze_row,
    make_event,
    make_input_df,
    write_data_dir,
)

CUTOFF = pd.Timestamp(queries.SCORING_START_DATE)


def _run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_reference_sql(name), data_dir).to_pandas()


def _run_query(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def _is_scored(row: dict, column: str) -> bool:
    return row[column] is not None and row[column].date() >= queries.SCORING_START_DATE


def test_tariffs_match_least_squares_fit(spark, data_dir):
    trips = _run_reference_sql("ordinary_trips_by_class", data_dir)
    expected = []
    for vehicle_class, group in trips.groupby("vehicle_class", dropna=False):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.distance_km, group.ride_duration_minutes]
        )
        coefficients = np.linalg.lstsq(design_matrix, group.price)[0]
        fit = (
            *map(float, coefficients),
            math.sqrt(np.mean((design_matrix @ coefficients - group.price) ** 2)),
        )
        expected_fit = fit if len(group) >= tariffs.MIN_TRIPS else [None] * 4
        expected.append(
            (
                None if pd.isna(vehicle_class) else vehicle_class,
                len(group),
                *expected_fit,
            )
        )
    assert_same_rows(queries.fare_model(spark, data_dir), expected)


def test_tariff_is_null_for_too_few_trips_or_collinear_features(spark):
    cases = {
        "exact": [(1 + n, 3 + n * n % 7) for n in range(10)],
        "few": [(1 + n, 3 + n * n % 7) for n in range(9)],
        "one speed": [(1.1 * n, 3 * n) for n in range(1, 11)],
        "one distance": [(3.3, 3 + n) for n in range(10)],
    }
    events = [
        make_event(
            minutes=minutes, distance_km=km, price=4 + km + minutes / 2, driver_id=name
        )
        for name, trips in cases.items()
        for km, minutes in trips
    ]
    drivers_df = make_input_df(
        spark,
        "driver_pool",
        ({"driver_id": name, "vehicle_class": name} for name in cases),
    )
    expected = {name: (name, len(trips), *[None] * 4) for name, trips in cases.items()}
    expected["exact"] = ("exact", 10, 4.0, 1.0, 0.5, 0.0)
    assert_same_rows(
        tariffs.fit_tariffs(make_bronze_df(spark, events), drivers_df),
        expected.values(),
    )


def test_predicted_durations_beat_median_baseline(spark, realistic_dir):
    scored = _run_query(queries.ride_duration_prediction, spark, realistic_dir)
    trips = _run_reference_sql("measured_trips", realistic_dir)
    training_trips = trips[trips.start_time_ts < CUTOFF]
    baseline_error = (
        (scored.actual_minutes - training_trips.actual_minutes.median()).abs().median()
    )
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().median() <= 0.6 * baseline_error


def test_predicted_durations_are_valid_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    def extend_scored_ride(row: dict) -> dict:
        if not (_is_scored(row, "start_time_ts") and row["end_time_ts"]):
            return row
        rounded_duration = pd.Timedelta(
            row["end_time_ts"] - row["start_time_ts"]
        ).round("min")
        return row | {
            "end_time_ts": row["end_time_ts"] + rounded_duration.to_pytimedelta()
        }

    modified_dir = write_data_dir(
        tmp_path,
        bronze_rides=map(extend_scored_ride, make_edge_case_tables()["bronze_rides"]),
    )
    before, after = (
        to_tuples(
            queries.ride_duration_prediction(spark, input_dir).drop("actual_minutes")
        )
        for input_dir in (awkward_dir, modified_dir)
    )
    trips = to_tuples(run_sql(load_reference_sql("measured_trips"), awkward_dir))
    assert_same_rows(
        (row[:3] for row in before), (row[:3] for row in trips if row[1] >= CUTOFF)
    )
    assert all(0 < row[-1] < math.inf for row in before)
    assert_same_rows(after, before)


def test_cancellation_risk_is_calibrated_and_ranks_cancelled_rides_higher(
    spark, realistic_dir
):
    scored = _run_query(queries.cancellation_risk, spark, realistic_dir)
    num_positives = scored.was_cancelled.sum()
    num_negatives = (~scored.was_cancelled).sum()
    mann_whitney_u = (
        scored.risk.rank()[scored.was_cancelled].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert mann_whitney_u / (num_positives * num_negatives) >= (
        0.6 if len(scored) >= 3_000 else 0.55
    )
    assert scored.risk.mean() == pytest.approx(scored.was_cancelled.mean(), abs=0.08)


def test_cancellation_risk_is_valid_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    scored_df = queries.cancellation_risk(spark, awkward_dir)
    assert_matches_sql(
        scored_df.drop("risk"), load_reference_sql("scored_requests"), awkward_dir
    )
    before = to_tuples(scored_df)
    assert before and all(0 <= risk <= 1 for *_, risk in before)
    cancellations = [
        bronze_row(make_event(ride_id=row[0], status="cancelled")) for row in before
    ]
    duplicated_rows = make_edge_case_tables()["bronze_rides"] * 2
    modified_dir = write_data_dir(
        tmp_path, bronze_rides=[*duplicated_rows, *cancellations]
    )
    expected = [
        (ride_id, requested_at, True, risk) for ride_id, requested_at, _, risk in before
    ]
    assert_same_rows(queries.cancellation_risk(spark, modified_dir), expected)


@pytest.mark.parametrize("past_rides", [0, 1, 2])
def test_models_handle_little_or_no_training_data(spark, tmp_path, past_rides):
    minute_by_ride = {"scored": 30 * 1440} | {f"past {n}": 0 for n in range(past_rides)}
    events = [
        bronze_row(make_event(minute, ride_id=ride_id, status=status))
        for ride_id, minute in minute_by_ride.items()
        for status in ("requested", "completed")
    ]
    input_dir = write_data_dir(tmp_path, bronze_rides=events)
    ((*_, duration),) = to_tuples(queries.ride_duration_prediction(spark, input_dir))
    ((*_, risk),) = to_tuples(queries.cancellation_risk(spark, input_dir))
    if past_rides:
        assert duration == pytest.approx(10, rel=1e-3) and 0 <= risk < 0.5
    else:
        assert duration is None and risk is None


def test_driver_segments_are_compact_and_converged(spark, realistic_dir):
    drivers = _run_query(queries.driver_segments, spark, realistic_dir)
    features = drivers[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(drivers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[drivers.index, drivers.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()


def test_driver_segments_cover_all_eligible_drivers(spark, data_dir):
    profiles_df = queries.driver_segments(spark, data_dir).drop("segment")
    assert_matches_sql(profiles_df, load_reference_sql("driver_profiles"), data_dir)


@pytest.mark.parametrize("prices", [[20], [20] * 6, [*[20] * 30, 21, 22, 40]])
def test_few_distinct_driver_profiles_get_separate_segments(spark, tmp_path, prices):
    events = [
        bronze_row(make_event(driver_id=f"d{n}", price=price))
        for n, price in enumerate(prices)
    ]
    input_dir = write_data_dir(tmp_path, bronze_rides=events * segments.MIN_RIDES)
    drivers = _run_query(queries.driver_segments, spark, input_dir)
    assert drivers.segment.between(1, 4).all()
    assert drivers.segment.nunique() == len(set(prices))


def test_forecast_beats_four_week_mean_baseline(spark, large_sample_dir):
    forecast = _run_query(queries.hourly_demand_forecast, spark, large_sample_dir)
    hourly_counts = _run_reference_sql("hourly_ride_counts", large_sample_dir)
    baseline = hourly_counts.actual_rides[hourly_counts.event_hour < CUTOFF].mean()
    mae = (forecast.actual_rides - forecast.forecast_rides).abs().mean()
    assert mae <= 0.8 * (forecast.actual_rides - baseline).abs().mean()


def test_forecast_gives_oldest_week_lower_but_nonzero_weight(spark, tmp_path):
    def get_noon_forecast(name: str, *weeks_ago: int) -> float:
        morning_events = [
            make_event((3 - lag) * 10_080 + 9 * 60) for lag in range(1, 11)
        ] * 20
        noon_events = [make_event((3 - lag) * 10_080 + 12 * 60) for lag in weeks_ago]
        input_dir = write_data_dir(
            tmp_path / name, bronze_rides=map(bronze_row, morning_events + noon_events)
        )
        forecast = _run_query(queries.hourly_demand_forecast, spark, input_dir)
        return forecast.sort_values("event_hour").forecast_rides.iloc[12]

    assert (
        0
        == get_noon_forecast("none")
        < get_noon_forecast("oldest", 10)
        < get_noon_forecast("newest", 1)
    )


def test_forecast_covers_full_week_without_target_leakage(spark, awkward_dir, tmp_path):
    forecast = _run_query(
        queries.hourly_demand_forecast, spark, awkward_dir
    ).sort_values("event_hour")
    hourly_counts = (
        _run_reference_sql("hourly_ride_counts", awkward_dir)
        .sort_values("event_hour")
        .tail(168)
    )
    assert list(forecast.event_hour.dt.tz_convert(None)) == list(
        hourly_counts.event_hour
    )
    assert list(forecast.actual_rides) == list(hourly_counts.actual_rides)
    assert (
        np.isfinite(forecast.forecast_rides).all()
        and forecast.forecast_rides.min() >= 0
    )

    training_rows = [
        row
        for row in make_edge_case_tables()["bronze_rides"]
        if not _is_scored(row, "created_at_ts")
    ]
    input_dir = write_data_dir(tmp_path, bronze_rides=training_rows)
    training_only_forecast = _run_query(
        queries.hourly_demand_forecast, spark, input_dir
    )
    assert list(
        training_only_forecast.sort_values("event_hour").forecast_rides
    ) == list(forecast.forecast_rides)


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    def make_ride(
        ride_id: str,
        km: float,
        driver_id: str = "small",
        price_factor: float = 1,
        **overrides,
    ):
        defaults = {"minutes": 2.5 * km, "price": 3 * km * price_factor}
        return bronze_row(
            make_event(
                ride_id=ride_id,
                driver_id=driver_id,
                distance_km=km,
                **defaults | overrides,
            )
        )

    normal_rides = [
        make_ride(f"a{n}", 3 + n % 9, price_factor=0.9 + n % 5 / 20) for n in range(300)
    ]
    premium_rides = [
        make_ride(f"b{n}", 3 + n % 9, "premium", price_factor=1.4) for n in range(60)
    ]
    anomalies = [
        make_ride("overpriced", 6, price_factor=100),
        make_ride("forgotten meter", 6, minutes=900),
        make_ride("negative", 6, price=-3.0),
        make_ride("premium fare in a small car", 6, price_factor=1.4),
    ]
    input_dir = write_data_dir(
        tmp_path, bronze_rides=[*normal_rides, *premium_rides, *anomalies]
    )
    top_scored = _run_query(queries.ride_anomaly_scores, spark, input_dir).nlargest(
        4, "anomaly_score"
    )
    assert dict(zip(top_scored.ride_id, top_scored.main_signal)) == {
        "overpriced": "fare_per_km",
        "forgotten meter": "speed",
        "negative": "price",
        "premium fare in a small car": "fare_per_km",
    }


def test_every_ride_gets_a_finite_anomaly_score(spark, data_dir):
    scored = _run_query(queries.ride_anomaly_scores, spark, data_dir)
    rides = _run_reference_sql("ride_ids", data_dir)
    assert sorted(scored.ride_id) == sorted(rides.ride_id)
    assert scored.anomaly_score.between(0, math.inf, inclusive="left").all()
