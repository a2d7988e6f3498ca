"""Every query that SQL can state is compared with its DuckDB statement."""

import os

import pytest

from cellscope import catalog
from cellscope.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    result = getattr(catalog, name)(spark, path)
    expected = duckdb_rows(path, ORACLE_SQL[name])
    assert_same_rows(result, expected)
