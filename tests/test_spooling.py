"""Tests for micro-batch spooling in streams that forward full messages."""

from lanecast.sources import layouts
from lanecast.sources.tables import StoredTable
from lanecast.streaming.dedup import drop_resends
from tests.builders import at, collect_sorted_rows


def test_batch_is_read_once_and_spooled_to_temporary_files(
    spark, tmp_path, feed, monkeypatch
):
    def spy_on_apply(table, df, change_id, original_apply=StoredTable.apply):
        input_files.extend(df.inputFiles())
        original_apply(table, df, change_id)

    input_files = []
    monkeypatch.setattr(StoredTable, "apply", spy_on_apply)
    reports = feed(
        drop_resends, [(1, at(0), "one"), (2, at(1), "one"), (3, at(2), "other")]
    )
    assert [report.input_rows for report in reports] == [3]
    assert input_files and all("/seen/_batch/" in path for path in input_files)
    assert not list((tmp_path / "checkpoint/seen/_batch").iterdir())
    deduplicated_df = layouts.unique_messages(f"{tmp_path}/out").read(spark)
    assert collect_sorted_rows(deduplicated_df, "message_id", "payload") == [
        (1, "one"),
        (3, "other"),
    ]
