"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.lines import HEADER
from linkloom.schema import EDGES_SCHEMA, FEED_ROWS_SCHEMA
from linkloom.sources.tables import create_metadata_df
from tests.odd_tables import make_stored_edge


def day(day_of_month: int) -> date:
    """Return the date for the given day of March 2024."""
    return date(2024, 2, 29) + timedelta(day_of_month)


def create_edge_df(
    spark: SparkSession, edges: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a DataFrame of stored edges from (individual, node, day of month). ``LV0`` rows become detach edges."""
    return create_metadata_df(
        spark,
        [make_stored_edge(x, y, day(day_of_month)) for x, y, day_of_month in edges],
        EDGES_SCHEMA,
    )


def create_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of feed rows from (path, device, individual, household)."""
    return create_metadata_df(spark, rows, FEED_ROWS_SCHEMA)


def write_feed_file(path: Path, *lines: str, header: str = HEADER) -> None:
    """Write a feed file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")


def list_visible_files(folder: Path) -> list[str]:
    """Recursively list the files visible to Spark, as paths relative to ``folder``."""
    paths = (
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return sorted(str(path.relative_to(folder)) for path in paths)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9f}")
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    records = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as tuples."""
    return _to_tuples(_run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, including duplicates."""
    expected = _run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert Counter(rows(df)) == Counter(_to_tuples(expected))
