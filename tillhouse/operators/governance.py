"""Column sensitivity tags, tag-based column masking and row-level access policies.

Policies only affect query results. They are not a security boundary: anyone with file access can bypass them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import StructField

from tillhouse.functions.masks import MaskFunction
from tillhouse.sources.readers import create_local_df

TAG_KEY = "pii_classification"


class AccessDenied(PermissionError):
    """Raised when a role requests tagged columns that it is not allowed to read."""

    def __init__(self, role: str, columns: Sequence[str]) -> None:
        super().__init__(f"the role {role!r} may not read {', '.join(columns)}")
        self.columns = list(columns)


class Access(Enum):
    """A role's access level for columns with a given tag."""

    RAW = "raw"
    MASKED = "masked"
    DENIED = "denied"


@dataclass(frozen=True)
class ColumnPolicy:
    """Masks by tag, and access levels by role and tag. ``default`` applies when there is no explicit grant."""

    masks: Mapping[str, MaskFunction]
    grants: Mapping[str, Mapping[str, Access]]
    default: Access = Access.DENIED

    def access(self, role: str, tag: str | None) -> Access:
        """Resolve a role's access to a tag. Untagged columns are raw; masked access without a mask is denied."""
        if tag is None:
            return Access.RAW
        level = self.grants.get(role, {}).get(tag, self.default)
        return (
            Access.DENIED if level is Access.MASKED and tag not in self.masks else level
        )


@dataclass(frozen=True)
class Principal:
    """The identity requesting access: a role and an optional assigned store."""

    role: str
    store_id: str | None = None


@dataclass(frozen=True)
class RowGrant:
    """A role's row-level access: all rows, rows for the listed stores, or rows for the principal's own store."""

    role: str
    all_rows: bool = False
    stores: tuple[str, ...] = ()
    own_store: bool = False

    def condition(self, principal: Principal) -> Column:
        """Return the row filter for a principal with this grant's role."""
        own_stores = (
            [principal.store_id]
            if self.own_store and principal.store_id is not None
            else []
        )
        return (
            lit(True)
            if self.all_rows
            else col("store_id").isin([*self.stores, *own_stores])
        )


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach a tag to each named column. Tags are stored as column metadata, which is preserved in Parquet."""
    for column, tag in tags.items():
        df = df.withMetadata(column, {**df.schema[column].metadata, TAG_KEY: tag})
    return df


def _get_tag(field: StructField) -> str | None:
    return field.metadata.get(TAG_KEY)


def tag_audit(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per tagged column in the given tables."""
    rows = [
        (name, field.name, field.dataType.simpleString(), TAG_KEY, _get_tag(field))
        for name, table in tables.items()
        for field in table.schema
        if _get_tag(field) is not None
    ]
    schema = "table_name string, column_name string, data_type string, tag_key string, tag_value string"
    return create_local_df(spark, sorted(rows), schema)


def apply_column_policy(
    df: DataFrame, role: str, policy: ColumnPolicy, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all) with the role's masks. Raises ``AccessDenied`` listing every denied column."""
    fields = df.select(*(df.columns if columns is None else columns)).schema.fields
    access_levels = {
        field.name: policy.access(role, _get_tag(field)) for field in fields
    }
    denied_columns = [
        name for name, level in access_levels.items() if level is Access.DENIED
    ]
    if denied_columns:
        raise AccessDenied(role, denied_columns)

    def apply_mask(field: StructField) -> Column:
        value = col(field.name)
        if access_levels[field.name] is Access.RAW:
            return value
        return policy.masks[_get_tag(field)](value, field.dataType).alias(field.name)

    # Without an alias, Spark would resolve a later filter or sort against columns that the projection left out.
    return df.select(*map(apply_mask, fields)).alias("governed")


def _build_row_filter(principal: Principal, grants: Sequence[RowGrant]) -> Column:
    return reduce(
        or_,
        (
            grant.condition(principal)
            for grant in grants
            if grant.role == principal.role
        ),
        lit(False),
    )


def apply_row_policy(
    df: DataFrame, principal: Principal, grants: Sequence[RowGrant]
) -> DataFrame:
    """Return the rows allowed by any of the principal's grants, or no rows if no grant applies."""
    return df.filter(_build_row_filter(principal, grants))


def expand_rows_by_principal(
    df: DataFrame, principals: Sequence[Principal], grants: Sequence[RowGrant]
) -> DataFrame:
    """Emit each row once per authorized principal, with the role in ``principal``. The table is scanned only once."""
    allowed_roles = array(
        *(
            when(_build_row_filter(principal, grants), principal.role)
            for principal in principals
        )
    )
    return df.select(explode(allowed_roles).alias("principal"), "*").dropna(
        subset="principal"
    )


def apply_access_policies(
    df: DataFrame,
    principal: Principal,
    grants: Sequence[RowGrant],
    policy: ColumnPolicy,
) -> DataFrame:
    """Filter rows on raw values, then apply the column policy so downstream operations see only the masked output."""
    return apply_column_policy(
        apply_row_policy(df, principal, grants), principal.role, policy
    )
