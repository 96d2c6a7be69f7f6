import duckdb
import pytest

from platewise.llm import sql
from platewise.llm.__main__ import QUERIES, main
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "repeated_passages"]
)
def test_cli_query_matches_reference_sql(spark, sample_data, tmp_path, name):
    data_dir = sample_data / "sf0.01"
    output_path = str(tmp_path / "result")
    main([name, "--data-dir", str(data_dir), "--output", output_path])
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        assert_same_rows(
            spark.read.parquet(output_path),
            connection.sql(sql.statement(name)).to_arrow_table(),
        )


def test_cli_exposes_every_operator():
    assert len(QUERIES) == 10
