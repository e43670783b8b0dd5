"""Shared test helpers for locating sample data, building test tables and comparing results."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.cli import find_jobs
from tillhouse.sources.schemas import SCHEMAS


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table. ``schema`` is an input table name or DDL string; columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using ``create_arrow_table``."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_to_table(
    data_dir: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row.values()) for row in records(df.select(*columns or "*"))]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Return the result of ``collect_tuples`` as a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows output by its file scans, after pruning and data skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (pc.field(field.name), "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-10,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{field.name} differs: {actual.take([mismatch_index]).to_pylist()} {expected.take([mismatch_index]).to_pylist()}"
            )


def make_checkout(
    transaction_id: str, event_time: str = "2026-09-10 12:00", **columns
) -> dict:
    """Build a checkout record with a default cashier and no publish delay. ``columns`` overrides the defaults."""
    row = {
        "transaction_id": transaction_id,
        "event_timestamp": utc(event_time),
        "publish_time": utc(event_time),
        "business_date": utc(event_time).date(),
        "store_id": "STORE_001",
        "cashier_id": "CASH_1001",
        "subtotal_amount": 100,
        "discount": 0,
        "tax_amount": 0,
        "total": 100,
    }
    return row | columns


def get_jobs_with_sql() -> list[tuple[Callable, str]]:
    """Return ``(job, statement)`` pairs for jobs that have a SQL constant of the same name."""
    statements = {
        job: vars(import_module(f"{job.__module__}_sql")).get(name.upper())
        for name, job in find_jobs().items()
    }
    return [(job, statement) for job, statement in statements.items() if statement]
