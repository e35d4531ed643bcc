"""Validate sketches, clustering, regressions and pooled models against exact results or held-out days."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanecast.jobs.learning import (
    predict_onsets,
    predict_speeds,
    train_onset_model,
    train_speed_model,
)
from lanecast.operators.history import quarter_speeds, with_congestion
from lanecast.operators.learning import build_onset_examples, build_speed_examples
from lanecast.operators.profiles import cluster_profiles
from lanecast.operators.sketches import frequent_sections, count_reporting_roads
from lanecast.plans import inputs, named_queries
from lanecast.plans.learning.queries import TRAINING_CUTOFF
from lanecast.session import temporary_defaults
from tests.builders import T0, create_dataframe, collect_sorted_rows
from tests.comparison import run_reference_sql


def result(spark, name: str, tables: str) -> pd.DataFrame:
    return named_queries()[name](spark, tables).toArrow().to_pandas()


def run_reference_sql_to_pandas(name: str, tables: str) -> pd.DataFrame:
    return run_reference_sql(name, tables).to_pandas()


def test_approx_quantiles_are_within_rank_tolerance(spark, either_tables):
    speeds_by_road = (
        run_reference_sql_to_pandas("road_minute_speeds", either_tables)
        .groupby("road_id")
        .speed
    )
    estimates = result(spark, "approx_speed_quantiles", either_tables).set_index(
        "road_id"
    )
    assert estimates.minutes.to_dict() == speeds_by_road.size().to_dict()
    for road_id, values in speeds_by_road:
        for q in (10, 50, 90):
            estimate = estimates.at[road_id, f"p{q}_speed"]
            assert (
                (values < estimate - 1e-9).mean() - 0.015
                <= q / 100
                <= (values <= estimate + 1e-9).mean() + 0.015
            )


def test_approx_distinct_counts_are_within_tolerance_at_every_scope(
    spark, either_tables
):
    history = run_reference_sql_to_pandas("typed_history", either_tables).fillna(
        {"city": "?"}
    )
    estimates = (
        result(spark, "approx_reporting_roads", either_tables)
        .fillna("?")
        .set_index(["scope", "city", "dt"])
    )
    scopes = [
        history.assign(scope="city_day"),
        history.assign(scope="city", dt="?"),
        history.assign(scope="network", city="?", dt="?"),
    ]
    groups = (
        pd.concat(scopes)
        .assign(pair=lambda pdf: pdf.road_id + pdf.minute_bucket)
        .groupby(["scope", "city", "dt"])
    )
    assert estimates.row_count.to_dict() == groups.size().to_dict()
    exact_counts = groups[["road_id", "pair"]].nunique()
    np.testing.assert_allclose(
        estimates.sort_index()[["roads", "road_minutes"]], exact_counts, rtol=0.03
    )


def test_duplicate_rows_do_not_change_distinct_counts(spark):
    constant_columns = f"'{T0}' AS minute_bucket", "'Elm' AS city", "'d' AS dt"
    df = spark.range(60_000).selectExpr("string(id) AS road_id", *constant_columns)
    duplicated_df = df.union(df.orderBy(F.desc("road_id"))).repartition(7)
    assert collect_sorted_rows(
        count_reporting_roads(df).drop("row_count")
    ) == collect_sorted_rows(count_reporting_roads(duplicated_df).drop("row_count"))
    assert count_reporting_roads(df.limit(0)).isEmpty()


def test_frequent_sections_match_exact_counts(spark, either_tables):
    events = run_reference_sql_to_pandas("traffic_event_parse", either_tables).query(
        "section_status in (3, 4)"
    )
    exact_counts = events.groupby(["road_id", "section_desc"]).size()
    estimates = result(spark, "approx_frequent_sections", either_tables).set_index(
        ["road_id", "section_desc"]
    )
    assert set(estimates.total_reports) == {exact_counts.sum()}
    frequencies = exact_counts / exact_counts.sum()
    assert (
        set(frequencies.index[frequencies > 0.002])
        <= set(estimates.index)
        <= set(frequencies.index[frequencies >= 0.001])
    )
    assert estimates.reports.to_dict() == exact_counts[estimates.index].to_dict()


def test_finds_frequent_sections_when_cardinality_exceeds_sketch_capacity(spark):
    section = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 450 = 1 THEN 'warm' WHEN id % 1200 = 2 THEN 'cool' END"
    )
    event = F.struct(
        F.lit("r1").alias("road_id"),
        F.coalesce(section, F.col("id").cast("string")).alias("section_desc"),
        F.lit(3).alias("section_status"),
    )
    columns = {
        "message_id": F.col("id"),
        "arrived_at": F.lit(None),
        "payload": F.to_json(event),
    }
    messages_df = spark.range(90_000).withColumns(columns)
    with temporary_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        report_counts = dict(
            collect_sorted_rows(
                frequent_sections(messages_df.coalesce(2)), "section_desc", "reports"
            )
        )
    assert report_counts == pytest.approx({"hot": 30_000, "warm": 200}, abs=30)
    assert frequent_sections(messages_df.limit(0)).isEmpty()


def test_profiles_are_assigned_to_nearest_centroid(spark, tables):
    minute_speeds = run_reference_sql_to_pandas("road_minute_speeds", tables)
    hourly_speeds = (
        minute_speeds.groupby(["road_id", minute_speeds.ts.dt.hour])
        .speed.mean()
        .unstack()
        .dropna()
    )
    expected = hourly_speeds.div(hourly_speeds.mean(axis=1), axis=0).dropna()
    clusters = (
        result(spark, "road_profile_clusters", tables).set_index("road_id").sort_index()
    )
    np.testing.assert_allclose(np.stack(clusters.profile), expected)
    centroids = expected.groupby(clusters.cluster_id).mean()
    distances = np.linalg.norm(
        expected.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [
        min(roads.index) for _, roads in clusters.groupby("cluster_id")
    ]
    assert len(centroids) == 5 and list(
        centroids.index[distances.argmin(axis=1)]
    ) == list(clusters.cluster_id)
    np.testing.assert_allclose(clusters.distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize(
    ("shapes", "expected"), [("", ""), ("11", "aa"), ("1121111113", "aacaaaaaaj")]
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, shapes, expected):
    profiles = [
        (chr(ord("a") + n), [float(shape)] * 24) for n, shape in enumerate(shapes)
    ]
    clusters_df = cluster_profiles(
        create_dataframe(spark, "road_id string, profile array<double>", profiles)
    )
    assert (
        "".join(
            cluster_id
            for _, cluster_id in collect_sorted_rows(
                clusters_df, "road_id", "cluster_id"
            )
        )
        == expected
    )


def join_later_speeds(tables: str, horizon_minutes: int) -> pd.DataFrame:
    """Self-join 15-minute bins to add the speed `horizon_minutes` ahead as `speed_later`, dropping unmatched bins."""
    speeds = run_reference_sql_to_pandas("quarter_speeds", tables)
    future_speeds = speeds.assign(ts=speeds.ts - timedelta(minutes=horizon_minutes))
    return speeds.merge(
        future_speeds, on=["road_id", "ts"], suffixes=("", "_later")
    ).sort_values(["road_id", "ts"])


def test_pooled_model_beats_persistence_baseline_on_holdout(spark, tables):
    holdout = join_later_speeds(tables, 60).loc[
        lambda pdf: pdf.ts + timedelta(hours=1) >= TRAINING_CUTOFF
    ]
    scored = result(spark, "pooled_speed_model", tables).sort_values(["road_id", "ts"])
    np.testing.assert_allclose(
        scored[["last_speed", "actual_speed"]], holdout[["speed", "speed_later"]]
    )
    assert (
        list(scored.ts) == list(holdout.ts + timedelta(hours=1))
        and scored.pred_speed.between(0, 150).all()
    )
    mae = (
        scored[["pred_speed", "last_speed"]]
        .sub(scored.actual_speed, axis=0)
        .abs()
        .mean()
    )
    assert mae.pred_speed <= 0.85 * mae.last_speed


def test_onset_model_meets_auc_threshold_on_holdout(spark, tables):
    uncongested = join_later_speeds(tables, 30).query(
        "speed > free_flow_speed / 2 + 1e-9"
    )
    holdout = uncongested[uncongested.ts >= TRAINING_CUTOFF]
    scored = result(spark, "congestion_onset_model", tables).sort_values(
        ["road_id", "ts"]
    )
    assert list(scored.onset) == list(
        holdout.speed_later <= holdout.free_flow_speed / 2 + 1e-9
    )
    assert (
        list(scored.ts) == list(holdout.ts) and scored.probability.between(0, 1).all()
    )
    onset_count = scored.onset.sum()
    roc_auc = (
        scored.probability.rank()[scored.onset].mean() - (onset_count + 1) / 2
    ) / (len(scored) - onset_count)
    assert roc_auc >= 0.85


@pytest.fixture(scope="module")
def small_inputs(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    speeds_df = with_congestion(
        quarter_speeds(inputs.minutes(spark, tables_dir)),
        inputs.road_list(spark, tables_dir),
    )
    weather_df = named_queries()["weather_observations"](spark, tables_dir)
    input_dfs = speeds_df, weather_df, inputs.calendar(spark, tables_dir)
    return [spark.createDataFrame(df.toArrow(), df.schema) for df in input_dfs]


def test_features_do_not_leak_future_data(small_inputs):
    speeds_df, weather_df, calendar_df = small_inputs
    cutoff = "TIMESTAMP_NTZ'2025-10-20 08:00:00'"
    perturbed_speeds_df = speeds_df.withColumn(
        "speed", F.expr(f"if(ts >= {cutoff}, speed + 7, speed)")
    )
    perturbed_weather_df = weather_df.withColumn(
        "precipitation_1h", F.expr(f"if(observed_ts >= {cutoff}, 9, precipitation_1h)")
    )

    def collect_features(examples_df, offset_minutes: int) -> list:
        before_cutoff_df = examples_df.where(
            f"ts < {cutoff} + INTERVAL {offset_minutes} MINUTES"
        ).orderBy("road_id", "ts")
        return [row.features for row in before_cutoff_df.collect()]

    perturbed_examples_df = build_speed_examples(
        perturbed_speeds_df, perturbed_weather_df, calendar_df
    )
    assert collect_features(
        build_speed_examples(speeds_df, weather_df, calendar_df), 60
    ) == collect_features(perturbed_examples_df, 60)
    assert collect_features(
        build_onset_examples(speeds_df, calendar_df), 0
    ) == collect_features(build_onset_examples(perturbed_speeds_df, calendar_df), 0)


def test_models_return_default_predictions_without_training_data(
    small_inputs, tmp_path
):
    speeds_df, weather_df, calendar_df = small_inputs
    early_cutoff = TRAINING_CUTOFF.replace(year=2000)
    speed_examples_df = build_speed_examples(speeds_df, weather_df, calendar_df)
    onset_examples_df = build_onset_examples(speeds_df, calendar_df)
    prediction = predict_speeds(
        speed_examples_df,
        train_speed_model(speed_examples_df, str(tmp_path), early_cutoff),
    ).first()
    assert prediction.pred_speed == prediction.last_speed
    assert (
        predict_onsets(
            onset_examples_df,
            train_onset_model(onset_examples_df, str(tmp_path), early_cutoff),
        )
        .first()
        .probability
        == 0.5
    )
