import pytest
from pyspark.sql import functions as F

from lanecast.llm.membership import may_be_among


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 490), (512, 12_000), (8, 49_000)]
)
def test_no_false_negatives_at_any_filter_saturation(spark, max_bytes, most_others):
    df = spark.range(50_000).select(
        F.nullif("id", F.lit(0)).alias("key"), (F.col("id") % 50 == 0).alias("wanted")
    )
    filtered_df = df.filter(may_be_among(df, df.filter("wanted"), "key", max_bytes))
    counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert counts[True] == 1000 and counts.get(False, 0) <= most_others


def test_empty_key_set_matches_no_rows(spark):
    df = spark.range(100)
    assert df.filter(may_be_among(df, spark.range(0), "id")).isEmpty()
