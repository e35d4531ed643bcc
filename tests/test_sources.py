"""Tests for readers, stored tables and topics. All malformed input here is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lanecast.operators.history import parse_history_between
from lanecast.operators.roads import active_road_rows, free_flow_speeds
from lanecast.session import temporary_defaults
from lanecast.sources import files
from lanecast.sources.formats import CSV, HEADERLESS_CSV, PARQUET
from lanecast.sources.inputs import HISTORY_SCHEMA, read_history, read_road_list
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import KafkaTopic, MessageFolder, MessageTable, open_topic
from tests.builders import T0, at, create_dataframe, collect_sorted_rows

COUNTS_SCHEMA = "key string, n bigint, dt string"


def add_counts(stored, fresh):
    return stored.unionByName(fresh).groupBy("key", "dt").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize(
    ("encoding", "newline"), [("utf-8", "\n"), ("utf-8-sig", "\r\n")]
)
def test_road_list_from_csv(spark, tmp_path, encoding, newline):
    lines = [
        "road_id,road_name,remark,free_flow_speed,is_active",
        '001, 环路 ,"a, ""b""\nc",60,1',
        "1,,,abc, 1",
        "2,Closed,,50,0",
        "3,Blank flag,,,",
    ]
    path = tmp_path / "roads.csv"
    path.write_bytes(newline.join(lines).encode(encoding))
    roads_df = read_road_list(spark, str(path))
    assert collect_sorted_rows(
        active_road_rows(roads_df),
        "line_no",
        "road_id",
        "road_name",
        "remark",
        "free_flow_speed",
        "pollable",
    ) == [
        (1, "001", "环路", 'a, "b"\nc', 60.0, True),
        (2, "1", "", "", None, False),
    ]
    assert collect_sorted_rows(free_flow_speeds(roads_df)) == [
        ("001", 60.0, 1),
        ("2", 50.0, 3),
    ]


def test_road_list_without_optional_columns_or_file(spark, tmp_path):
    path = tmp_path / "roads.csv"
    assert free_flow_speeds(read_road_list(spark, str(path))).isEmpty()
    path.write_text("road_id,road_name\nr1,High Street\n")
    roads_df = read_road_list(spark, str(path))
    assert collect_sorted_rows(active_road_rows(roads_df), "road_id") == [("r1",)]
    assert free_flow_speeds(roads_df).isEmpty()


def test_history_reads_the_same_from_csv_and_parquet(spark, data_dir, tmp_path):
    history_df = read_history(
        spark, str(data_dir / "sf0.001" / "speed_history.parquet")
    )
    StoredTable(str(tmp_path), HISTORY_SCHEMA, ("dt",), CSV).replace_partitions(
        history_df
    )
    assert collect_sorted_rows(
        read_history(spark, str(tmp_path))
    ) == collect_sorted_rows(history_df)


def test_history_needs_only_required_columns(spark, tmp_path, caplog):
    path = tmp_path / "history.csv"
    assert read_history(spark, str(path)).isEmpty()
    path.write_text(f"road_id,minute_bucket\n002,{T0}\n")
    assert read_history(spark, str(path)).isEmpty()
    assert "No history" in caplog.text and "['avg_speed']" in caplog.text
    path.write_text(f"avg_speed,road_id,minute_bucket\n41.5,002,{T0}\n")
    assert collect_sorted_rows(
        parse_history_between(read_history(spark, str(path)), T0, T0)
    ) == [("002", None, T0, 41.5, None)]


def test_history_columns_are_resolved_by_name_per_file(spark, tmp_path, caplog):
    csv_by_day = {
        "18": f"road_id,minute_bucket\nr0,{T0}",
        "19": f"minute_bucket,road_id,avg_speed\n{T0},r1,40",
        "20": f"road_id,road_name,avg_speed,free_flow_speed,minute_bucket\nr2,Lane,50,60,{T0}",
    }
    for day, text in csv_by_day.items():
        (tmp_path / f"dt=2025-10-{day}").mkdir()
        (tmp_path / f"dt=2025-10-{day}/rows [1].csv").write_text(text)
    history_df = parse_history_between(read_history(spark, str(tmp_path)), T0, T0)
    assert collect_sorted_rows(history_df) == [
        ("r1", None, T0, 40, None),
        ("r2", "Lane", T0, 50, 60),
    ]
    assert "['avg_speed']" in caplog.text


@pytest.mark.parametrize("file_format", [CSV, HEADERLESS_CSV, PARQUET])
def test_strings_round_trip_unchanged(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "#c",
        "null",
        "\\N",
        "路𠮷",
        "\t",
    ]
    partition_values = ["2025-10-20", "", "002", "a/b=c%20 *"]
    df = create_dataframe(
        spark,
        COUNTS_SCHEMA,
        [(text, n, dt) for n, text in enumerate(texts) for dt in partition_values],
    )
    table = StoredTable(str(tmp_path), COUNTS_SCHEMA, ("dt",), file_format)
    table.replace_partitions(df)
    table.upsert(df, lambda stored, fresh: stored.unionByName(fresh))
    assert collect_sorted_rows(table.read(spark)) == collect_sorted_rows(df.union(df))


def test_empty_dataframe_writes_no_data_files(spark, tmp_path):
    table = StoredTable(str(tmp_path), COUNTS_SCHEMA, ("dt",), CSV)
    table.replace_partitions(create_dataframe(spark, COUNTS_SCHEMA, []))
    assert not list(tmp_path.rglob("part-*"))
    assert table.read(spark).isEmpty()


def test_upsert_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    table = StoredTable(str(tmp_path), COUNTS_SCHEMA, ("dt",))
    table.replace_partitions(
        create_dataframe(
            spark, COUNTS_SCHEMA, [("a", 1, "d1"), ("b", 1, "d1"), ("a", 1, "d2")]
        )
    )
    original_files = set((tmp_path / "dt=d2").iterdir())
    for _ in range(2):
        table.upsert(
            create_dataframe(spark, COUNTS_SCHEMA, [("a", 5, "d1"), ("c", 1, "d3")]),
            add_counts,
            "change",
        )
    assert collect_sorted_rows(table.read(spark)) == [
        ("a", 1, "d2"),
        ("a", 6, "d1"),
        ("b", 1, "d1"),
        ("c", 1, "d3"),
    ]
    assert set((tmp_path / "dt=d2").iterdir()) == original_files
    assert not list((tmp_path / "_staged").iterdir())


def test_interrupted_upsert_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    table = StoredTable(str(tmp_path), COUNTS_SCHEMA, ("dt",))
    original_write = StoredTable._write
    table.replace_partitions(
        create_dataframe(spark, COUNTS_SCHEMA, [("a", 1, "d1"), ("b", 1, "d1")])
    )
    updates_df = create_dataframe(spark, COUNTS_SCHEMA, [("a", 5, "d1")])

    def interrupt_after_partial_write(self, df):
        original_write(self, df.filter("key = 'a'"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_write", interrupt_after_partial_write)
        table.upsert(updates_df, add_counts, "first")
    table.upsert(updates_df, add_counts, "second")
    table.upsert(updates_df, add_counts, "first")
    assert collect_sorted_rows(table.read(spark)) == [("a", 11, "d1"), ("b", 1, "d1")]


def test_open_topic_resolves_type_and_options_from_location():
    assert open_topic("hdfs://host/messages.parquet/", 3) == MessageTable(
        "hdfs://host/messages.parquet", 3
    )
    assert open_topic("/events") == MessageFolder("/events")
    kafka = open_topic("kafka://one:9092,two:9092/traffic")
    assert kafka.connection("subscribe") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "traffic",
    }
    options = open_topic(
        f"{kafka.location}?startingOffsets=earliest&kafka.security.protocol=SSL"
    ).connection("topic")
    assert options == kafka.connection("topic") | {
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        replace(kafka, location="kafka://one:9092").connection("topic")


def test_converts_kafka_records_to_messages(spark):
    offsets_df = create_dataframe(
        spark,
        "partition int, offset bigint, at timestamp_ntz",
        [(0, 1, T0), (1, 0, T0), (1, 1, at(5))],
    )
    records_df = offsets_df.withColumns(
        {"timestamp": F.col("at").cast("timestamp"), "value": F.lit("路".encode())}
    )
    assert collect_sorted_rows(KafkaTopic.as_messages(records_df)) == [
        (1, T0, "路"),
        (65536, T0, "路"),
        (65537, at(5), "路"),
    ]


def test_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first_path = files.new_workspace(spark, "job")
    second_path = files.new_workspace(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path


def test_temporary_defaults_respect_explicit_config_and_are_reverted(spark):
    with temporary_defaults(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.sql.pivotMaxValues": "7"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert spark.conf.get("spark.sql.pivotMaxValues") == "7"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None
