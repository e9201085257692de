"""Compare every query that has a reference SQL statement with DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatelag.queries import discover_queries, plain_sql
from tests import made_up
from tests.comparing import assert_tables_equal, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if plain_sql.has_statement(name)
}
QUERIES_REQUIRING_INPUT = ("ingest_flight_csv", "clean_flight_files")


@pytest.fixture(scope="module", params=["awkward", "empty"])
def tables(request, sample_data, tmp_path_factory):
    """Write the sample tables, either with edge-case rows appended or with no rows."""
    data_dir = tmp_path_factory.mktemp("tables") / request.param
    for name, rows in made_up.make_edge_case_rows().items():
        sample = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        made_up.write(
            table[:0] if request.param == "empty" else table,
            data_dir / f"{name}.parquet",
        )
    return data_dir


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since planning time dominates on small tables."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [params["name"] for params in selected if params["tables"] == tables.name]

    def run_query(name):
        return QUERIES[name](spark, str(tables)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(name, tables, results):
    if tables.name == "empty" and name in QUERIES_REQUIRING_INPUT:
        with pytest.raises(ValueError, match="no delivered lines"):
            results[name].result()
    else:
        assert_tables_equal(
            results[name].result(), run_sql(plain_sql.load_statement(name), tables)
        )
