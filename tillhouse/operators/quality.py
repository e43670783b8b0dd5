"""Data quality checks: table shape, row-level rules and parity between runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
)

from tillhouse.functions.arithmetic import zero_if_null
from tillhouse.operators.relational import union_all

TOTALS = "TOTALS"


class TableShapeError(RuntimeError):
    """Raised when a table fails a column, not-null or row count check."""


def check_shape(df: DataFrame, columns: Sequence[str], expected_rows: int) -> None:
    """Raise ``TableShapeError`` unless the column names, column order and row count match exactly."""
    if df.columns != list(columns):
        raise TableShapeError(f"the columns are {df.columns}, not {list(columns)}")
    row_count = df.count()
    if row_count != expected_rows:
        raise TableShapeError(f"there are {row_count} rows, not {expected_rows}")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TableShapeError`` if any of the columns contains a null.

    Parquet stores null counts per row group, so most of the scan is skipped when there are no nulls.
    """
    invalid_row = df.select(*columns).filter(reduce(or_, map(isnull, columns))).first()
    if invalid_row is not None:
        raise TableShapeError(
            f"a row has a null {' and '.join(name for name in columns if invalid_row[name] is None)}"
        )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


@dataclass(frozen=True)
class RowRule:
    """A row-level SQL condition and the minimum percentage of rows that must satisfy it for the rule to pass."""

    name: str
    condition: str
    dimension: str = "INTEGRITY"
    rule_type: str = "SQL Row Check"
    column: str | None = None
    pass_percent: float = 100

    @classmethod
    def not_null(cls, name: str, column: str) -> "RowRule":
        """Create a rule that requires ``column`` to be non-null."""
        return cls(
            name, f"`{column}` IS NOT NULL", "COMPLETENESS", "Null Check", column
        )


def evaluate_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate all rules in a single pass and return one result per rule. A row fails if its condition is null."""
    pass_counts = array(*(count_if(expr(rule.condition)) for rule in rules))
    counts = df.agg(count("*").alias("rows_evaluated"), pass_counts.alias("ok"))
    rows_evaluated = col("rows_evaluated")
    results = (
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.dimension).alias("rule_dimension"),
            lit(rule.rule_type).alias("rule_type"),
            lit(rule.column).cast("string").alias("rule_column"),
            rows_evaluated,
            col("ok")[index].alias("rows_passed"),
            try_divide(100 * col("ok")[index], rows_evaluated).alias("passed_percent"),
            (100 * col("ok")[index] >= rule.pass_percent * rows_evaluated).alias(
                "rule_passed"
            ),
        )
        for index, rule in enumerate(rules)
    )
    return counts.select(inline(array(*results)))


@dataclass(frozen=True)
class Measure:
    """A column to compare, its name in the parity report, and whether it is additive."""

    column: str
    name: str
    additive: bool = True

    def total(self, df: DataFrame) -> Column:
        """Return an aggregate expression for the measure's exact sum, or null if it is non-additive."""
        exact_sum = zero_if_null(F.sum(col(self.column).cast("decimal(38,10)")))
        return (exact_sum if self.additive else lit(None)).cast(
            df.schema[self.column].dataType
        )


def build_parity_report(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Compare two tables with a full outer join on ``keys``, adding an ``is_match`` column and a ``TOTALS`` row.

    Keys are cast to strings. Both keys and measures are compared with null-safe equality.
    """

    def prepare_side(df: DataFrame, prefix: str) -> DataFrame:
        join_key = struct(
            *(col(key).cast("string").alias(key) for key in keys),
            lit(False).alias("_is_total"),
        )
        total_key = struct(
            *(lit(TOTALS).alias(key) for key in keys), lit(True).alias("_is_total")
        )
        totals = (measure.total(df) for measure in measures)
        with_totals = df.select(
            join_key, *(measure.column for measure in measures)
        ).union(df.agg(total_key, *totals))
        return with_totals.toDF(
            "_key", *(f"{prefix}_{measure.name}" for measure in measures)
        )

    column_pairs = [
        (f"actual_{measure.name}", f"expected_{measure.name}") for measure in measures
    ]
    all_equal = array_min(
        array(*(col(left).eqNullSafe(col(right)) for left, right in column_pairs))
    )
    joined = prepare_side(actual, "actual").join(
        prepare_side(expected, "expected"), "_key", "full"
    )
    measure_columns = (column for pair in column_pairs for column in pair)
    return joined.select(
        *(f"_key.{key}" for key in keys), *measure_columns, all_equal.alias("is_match")
    )
