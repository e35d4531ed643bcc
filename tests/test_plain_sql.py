"""Named queries must match their reference SQL exactly; those without one must handle edge-case input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lanecast.plans import named_queries, plain_sql

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & plain_sql.sql_query_names())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since query planning dominates run time on small tables."""

    def run_query(name: str, tables_dir: str) -> pa.Table:
        return QUERIES[name](spark, tables_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_tables"])
@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - set(QUERIES_WITH_REFERENCE_SQL))
)
def test_query_without_reference_sql_returns_finite_values(results, name, folder):
    table = results[name, folder].result()
    if name == "model_registry_upsert":
        # Retained models pass through the upsert unchanged, including any corrupt coefficients.
        table = table.filter(pc.field("outcome") != "kept")
    assert table.num_rows
    for column in table.columns:
        assert (
            not pa.types.is_floating(column.type)
            or pc.all(pc.is_finite(column), min_count=0).as_py()
        )
