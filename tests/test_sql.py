"""Compare query results with the equivalent SQL run in DuckDB."""

import duckdb
import pytest

from deskmill.queries.catalog import all_queries
from deskmill.queries.sql import sql_for, sql_names
from deskmill.schemas import TABLES
from tests.support import assert_same_rows


@pytest.fixture(scope="session")
def database(tables):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize(
    "name", [name for name in sql_names() if name in all_queries()]
)
def test_query_matches_duckdb_sql(name, result, database, tables, made_up_tables):
    if tables == made_up_tables and "filter_rules" in sql_for(name):
        pytest.skip(
            "The made-up rules repeat a named group, which DuckDB's regular expressions can't do."
        )
    assert_same_rows(
        result(name), database.sql(sql_for(name)).to_arrow_table().to_pylist()
    )
