"""Check that corpus queries expressible in SQL return exactly the same rows as their reference SQL."""

from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanecast.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import edge_case_rows, generate_text, words


@pytest.fixture(scope="module")
def borderline_tables(tmp_path_factory) -> str:
    """Write edge-case texts, chained near-duplicates, ~400-byte repeats and fake credentials; return the directory."""
    chain = [
        " ".join(words("chain", 400)[start : start + 189]) for start in (0, 15, 30, 46)
    ]
    repeats = [
        f"{delimiter}{generate_text(size, 200)[:size]}{delimiter}"
        for size in (399, 400, 401)
        for delimiter in "<>"
    ]
    secrets = [
        "🙂 ToKen = 'made-up' secret=short",
        f"é AKIA{'EXAMPLE0' * 2} AKIA0 api_key:{'0a' * 12} {'f' * 23}",
    ]
    texts = (
        [row[1] for row in edge_case_rows()]
        + chain
        + repeats
        + secrets
        + ["Two Words", "two\twords", "é" * 201]
    )
    tables_dir = tmp_path_factory.mktemp("borderline")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tables_dir / "documents.parquet",
    )
    return str(tables_dir)


@pytest.mark.parametrize("folder", ["tables", "borderline_tables"])
@pytest.mark.parametrize(
    ("query", "statement", "unstated"),
    [
        (queries.near_duplicate_groups, "near_duplicate_groups.sql", ()),
        (queries.repeated_text_removal, "repeated_text_removal.sql", ()),
        (queries.secret_findings, "base_secret_findings.sql", ("spans",)),
    ],
)
def test_query_matches_reference_sql(
    request, spark, query, statement, unstated, folder
):
    tables_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tables_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(
            (files("lanecast.llm") / statement).read_text()
        ).to_arrow_table()
    assert_same_rows(query(spark, tables_dir).drop(*unstated).toArrow(), expected)
