"""Additive schema evolution for Parquet tables, without rewriting existing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.folders import partition_values
from tillhouse.sources.writers import write_table

VERSION_COLUMN = "schema_version"


class SchemaChangeError(ValueError):
    """Raised when a schema change would break readers of the table."""


def check_additive(old: StructType, new: StructType) -> None:
    """Raise ``SchemaChangeError`` for any change from ``old`` to ``new`` other than added nullable columns."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old, new)
    )
    errors = [f"{col} is removed" for col in old_types if col not in new_types]
    errors += [
        f"{col} changes to {dtype}"
        for col, dtype in new_types.items()
        if old_types.get(col, dtype) != dtype
    ]
    errors += [
        f"{field.name} isn't nullable"
        for field in new
        if field.name not in old_types and not field.nullable
    ]
    if errors:
        raise SchemaChangeError(
            "only nullable columns may be added, but " + ", ".join(errors)
        )


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table partitioned by schema version.

    Each version extends the previous one, so the latest schema can read all versions and readers avoid merging
    schemas from every file footer.
    """

    spark: SparkSession
    path: str

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def _schemas(self) -> dict[int, StructType]:
        versions = map(int, partition_values(self.spark, self.path, VERSION_COLUMN))
        return {
            version: self.spark.read.parquet(self._folder(version)).schema
            for version in versions
        }

    def write(self, df: DataFrame, version: int, mode: str = "append") -> None:
        """Append to or overwrite one version, after checking schema compatibility with every stored version."""
        for stored_version, stored_schema in self._schemas().items():
            if stored_version <= version:
                check_additive(stored_schema, df.schema)
            if stored_version >= version:
                check_additive(df.schema, stored_schema)
        write_table(df, self._folder(version), mode)

    def read(self) -> DataFrame:
        """Read all versions with the latest schema. Columns missing from a row's version are null."""
        schemas = self._schemas()
        return self.spark.read.schema(
            schemas[max(schemas)].add(VERSION_COLUMN, "integer")
        ).parquet(self.path)
