"""Test that approximations are within tolerance and that models match or beat naive baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from annalake.analytics import estimates
from annalake.functions.times import instant
from annalake.models import deletion_risk, regions, volume
from annalake.sources.events import all_user_events
from annalake.sources.tables import read_bronze
from annalake.storage.lake import create_lake_from_data_dir
from tests.builders import append_events, at, make_bronze_df, column, event
from tests.compare import to_sorted_rows, run_sql

INSERT = {"source_metadata": {"change_type": "INSERT", "is_deleted": False}}
MINUTES_PER_WEEK = 7 * 1440


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return (
        all_user_events(read_bronze(spark, data_dir), "source_ts", "email", "phone")
        .toArrow()
        .to_pylist()
    )


def test_approx_changed_users_is_within_five_percent(spark, data_dir, events):
    user_ids_by_day = defaultdict(list)
    for row in events:
        if row["_id"] is not None and row["source_ts"]:
            user_ids_by_day[row["source_ts"].date()].append(row["_id"])

    def expected_distinct_users(end_date, days: int):
        user_ids = {
            user_id
            for offset in range(days)
            for user_id in user_ids_by_day.get(end_date - timedelta(offset), [])
        }
        return pytest.approx(len(user_ids), rel=0.05, abs=2)

    expected = [
        (
            day,
            len(ids),
            expected_distinct_users(day, 1),
            expected_distinct_users(day, 7),
        )
        for day, ids in sorted(user_ids_by_day.items())
    ]
    assert sorted(estimates.approx_changed_users(spark, data_dir).collect()) == expected
    sketches_df = estimates.build_daily_user_sketches(read_bronze(spark, data_dir))
    end_date = max(user_ids_by_day)
    assert estimates.estimate_changed_users_between(
        sketches_df, end_date - timedelta(29), end_date
    ).first().users == expected_distinct_users(end_date, 30)


def test_span_quantile_rank_error_is_within_half_a_percentile(spark, data_dir, events):
    timestamps_by_user = defaultdict(list)
    for row in events:
        timestamps_by_user[row["_id"]].append(
            row["source_ts"] and row["source_ts"].replace(second=0, microsecond=0)
        )
    non_null_timestamps = [
        list(filter(None, times))
        for times in timestamps_by_user.values()
        if len(times) > 1 and any(times)
    ]
    spans = np.array(
        [
            (max(times) - min(times)) // timedelta(minutes=1)
            for times in non_null_timestamps
        ]
    )

    quantiles = estimates.approx_event_span_quantiles(spark, data_dir).collect()
    assert [row.percent for row in quantiles] == [10, 25, 50, 75, 90, 99]
    for percent, user_count, span in quantiles:
        assert user_count == len(spans) and span in spans
        assert (spans < span).mean() <= (percent + 0.5) / 100 and (
            spans <= span
        ).mean() >= (percent - 0.5) / 100


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 3 == 0, "")
        .when(id_col % 300 == 1, "often")
        .when(id_col % 1200 == 2, "seldom")
    )
    df = spark.range(600_000).select(
        F.when(id_col % 3 < 2, F.coalesce(value_col, F.hex(id_col))).otherwise(
            value_col
        )
    )
    estimated_counts = {
        row.value: row.estimated_rows
        for row in estimates.find_frequent_values(df.toDF("v"), ["v"], 0.002).collect()
    }
    assert estimated_counts == pytest.approx({"": 200_000, "often": 2000}, abs=600)


def test_approx_frequent_values_respects_support_and_error_bounds(
    spark, data_dir, events
):
    exact_counts = Counter(
        (name, row[name])
        for row in events
        for name in ("_id", "email", "phone")
        if row[name] is not None
    )
    frequent_values = {
        (row.field, row.value): row
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(events)
    } <= frequent_values.keys()
    for key, row in frequent_values.items():
        assert row.total_rows == len(events)
        assert (
            abs(row.estimated_rows - exact_counts[key])
            <= 0.001 * len(events)
            <= exact_counts[key]
        )


def auc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_deletion_label_covers_signup_through_seven_days_inclusive(spark):
    deletion_minutes = {
        "at once": 0,
        "on time": MINUTES_PER_WEEK,
        "too late": MINUTES_PER_WEEK + 0.001,
        "before": -1,
    }
    last_in_log = {"sort_keys": [2_000_000_000, 1]}
    bronze_df = make_bronze_df(
        spark,
        *(
            event(user_id, 0, envelope=INSERT)
            for user_id in [*deletion_minutes, "stays"]
        ),
        *(
            event(user_id, minute, deleted=True, envelope=last_in_log)
            for user_id, minute in deletion_minutes.items()
        ),
        *(
            event("older than the capture", 0),
            event("older than the capture", 1, envelope=INSERT),
        ),
    )
    labels = dict(
        deletion_risk.label_signups(bronze_df)
        .select("_id", "deleted_in_week")
        .collect()
    )
    assert labels == {
        "at once": True,
        "on time": True,
        "too late": False,
        "before": False,
        "stays": False,
    }


def test_risk_model_auc_matches_or_beats_domain_rate_baseline(spark, data_dir):
    cutoff = datetime(2026, 1, 15)
    lake = create_lake_from_data_dir(spark, data_dir)
    metrics = deletion_risk.train_and_score(lake, cutoff)
    signups_pdf = (
        deletion_risk.label_signups(read_bronze(spark, data_dir)).toArrow().to_pandas()
    )
    train_pdf = signups_pdf[signups_pdf.signup_ts < cutoff]
    scored_pdf = (
        lake.silver.read(deletion_risk.SCORES_TABLE)
        .toArrow()
        .to_pandas()
        .merge(signups_pdf)
    )
    holdout_pdf = scored_pdf[scored_pdf.signup_ts < datetime(2026, 1, 29)]
    domain_rates = holdout_pdf.email_domain.map(
        train_pdf.groupby("email_domain").deleted_in_week.mean()
    )

    assert (
        len(scored_pdf) == len(signups_pdf) - len(train_pdf)
        and scored_pdf.risk.between(0, 1).all()
    )
    model_auc = auc(holdout_pdf.risk, holdout_pdf.deleted_in_week)
    assert model_auc >= auc(
        domain_rates.fillna(train_pdf.deleted_in_week.mean()),
        holdout_pdf.deleted_in_week,
    )
    assert metrics["held_out_auc"] == pytest.approx(model_auc, abs=0.03)


def test_region_clusters_converge_and_beat_longitude_band_baseline(spark, data_dir):
    lake = create_lake_from_data_dir(spark, data_dir)
    users_pdf = (
        regions.locate_users(lake, 8).toArrow().to_pandas().sort_values("longitude")
    )
    points = users_pdf[["latitude", "longitude"]].to_numpy()
    assigned_centroids = users_pdf[["centre_latitude", "centre_longitude"]].to_numpy()
    centroids = np.array(to_sorted_rows(lake.gold.read(regions.CENTRES_TABLE)))[:, 1:]

    def compute_inertia(clusters) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    inertia = ((points - assigned_centroids) ** 2).sum()
    assert (
        len(centroids) == 8
        and (centroids[users_pdf.cluster] == assigned_centroids).all()
    )
    assert inertia == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )
    assert inertia <= compute_inertia(np.array_split(points, 8))
    assert (
        compute_inertia(
            points[users_pdf.cluster == cluster] for cluster in set(users_pdf.cluster)
        )
        >= 0.99 * inertia
    )


def test_each_location_is_a_centroid_when_fewer_locations_than_clusters(lake):
    coordinates = [(0.1, 0.7)] * 3 + [(90, -180), (91, 0), (None, 0)]
    addresses = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in coordinates
    ]
    append_events(
        lake,
        *(
            event(str(index), 0, address=address)
            for index, address in enumerate(addresses)
        ),
    )
    assert column(
        regions.locate_users(lake, 8), "centre_latitude", "_id"
    ) == pytest.approx([0.1, 0.1, 0.1, 90])


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    cutoff = datetime(2026, 1, 26)
    lake = create_lake_from_data_dir(spark, data_dir)
    metrics = volume.publish_forecast(lake, cutoff)
    hourly_sql = "SELECT date_trunc('hour', source_ts), count(DISTINCT uuid) FROM users_cdc GROUP BY 1"
    actual = Counter(dict(to_sorted_rows(run_sql(data_dir, hourly_sql))))
    hours = [cutoff + timedelta(hours=hour) for hour in range(168)]
    forecast = sorted(to_sorted_rows(lake.gold.read(volume.FORECAST_TABLE)))

    assert [row[:2] for row in forecast] == [(hour, actual[hour]) for hour in hours]
    forecast_mae = np.mean(
        [abs(observed - predicted) for _, observed, predicted in forecast]
    )
    naive_mae = np.mean(
        [abs(actual[hour] - actual[hour - timedelta(7)]) for hour in hours]
    )
    assert forecast_mae < naive_mae
    assert (metrics["forecast_error"], metrics["week_earlier_error"]) == pytest.approx(
        (forecast_mae, naive_mae)
    )


def test_forecast_extrapolates_trend_and_ignores_outlier_weeks_and_future_data(spark):
    weekly_counts = {-30: 1, -3: 10, -2: 12, -1: 14, 0: 99}
    bronze_df = make_bronze_df(
        spark,
        *(
            event("a", week * MINUTES_PER_WEEK)
            for week, count in weekly_counts.items()
            for _ in range(count)
        ),
    )
    for input_df in (bronze_df, bronze_df.where(F.col("source_ts") < instant(at(0)))):
        forecast_df = volume.forecast_week(
            volume.compute_hourly_volume(input_df, at(0)), at(0)
        )
        assert column(forecast_df, "predicted_events", "hour_start") == pytest.approx(
            [16, *[0] * 167]
        )


@pytest.mark.parametrize(
    ("totals", "forecast"),
    [([100] * 6 + [20, 20], 20), ([100] * 5 + [3, 100, 100], 100)],
)
def test_forecast_follows_level_shift_but_ignores_single_outlier(
    spark, totals, forecast
):
    weekly_rows = [(week, 0, total) for week, total in enumerate(totals, -len(totals))]
    forecast_df = volume.forecast_week(
        spark.createDataFrame(weekly_rows, ["week", "hour", "events"]), at(0)
    )
    assert sum(column(forecast_df, "predicted_events")) == pytest.approx(forecast)
