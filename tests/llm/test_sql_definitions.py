import duckdb
import pytest

from pulsefold.llm.jobs import JOBS
from pulsefold.sources.tables import table_path
from pulsefold.sql_definitions import load_sql_definition, sql_files
from tests.support.results import assert_same_rows


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql_files()])
def test_job_matches_sql_definition(spark, study, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(study, table)).create_view(table)
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_rows(JOBS[name](spark, study), expected)
