"""Tests that gap filling returns only the large array columns a query uses downstream."""

import re

import pytest

from lanecast.plans import named_queries
from lanecast.sources.inputs import HISTORY_SCHEMA
from tests.builders import T0, create_dataframe, history_row


@pytest.fixture
def arrays_of(spark, tmp_path, capsys):
    def get_output_array_columns(query: str) -> list[str]:
        create_dataframe(
            spark, HISTORY_SCHEMA, [history_row("r1", T0, 40)]
        ).write.parquet(f"{tmp_path}/speed_history.parquet")
        named_queries()[query](spark, str(tmp_path)).explain()
        columns = re.search(r"MapInArrow fill\(.*\[(.*)\]", capsys.readouterr().out)[1]
        return re.findall(r"\b(observed|speeds|sources)#", columns)

    return get_output_array_columns


def test_prepared_series_prunes_observed_array(arrays_of):
    assert arrays_of("prepared_series") == ["speeds", "sources"]


def test_series_profile_prunes_all_arrays(arrays_of):
    assert arrays_of("series_profile") == []


@pytest.mark.parametrize(
    "query", ["baseline_forecast", "baseline_residuals", "fallback_forecast"]
)
def test_baseline_queries_keep_only_speeds_array(arrays_of, query):
    assert arrays_of(query) == ["speeds"]
