"""Jobs whose result plain SQL can state, checked against DuckDB."""

import pytest

from postingflow import queries as Q
from postingflow import reference_sql
from tests.compare import duckdb_rows, normalized, spark_rows


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLE))
def test_matches_reference_sql(spark, tables_root, name):
    df = getattr(Q, name)(spark, tables_root)
    cols, expected = duckdb_rows(tables_root, reference_sql.ORACLE[name])
    assert df.columns == cols
    assert normalized(spark_rows(df)) == normalized(expected)
