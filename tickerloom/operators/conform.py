"""Schema enforcement that flags invalid rows instead of failing the run."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tickerloom.schemas import TableSpec


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def conform(
    df: DataFrame, spec: TableSpec, columns: Collection[str] | None = None
) -> DataFrame:
    """Cast the table's columns, apply defaults, and flag rows that violate the schema.

    A rejected row has a `reject_reason`, like 'missing:url' or 'bad_type:beta', and its original
    values as JSON in `raw`. Both are null for a valid row. Existing rejections are preserved, and
    columns that are not in the table's schema pass through.

    Args:
        df: The rows to validate.
        spec: The target table.
        columns: The table's columns to validate. Defaults to all.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    fields = [
        field for field in spec.schema if columns is None or field.name in columns
    ]
    column_exprs, checks = {}, []
    for field in fields:
        value, field_checks = _conform_field_sql(
            field, source_types.get(field.name), spec.defaults.get(field.name)
        )
        checks += field_checks
        if value != f"`{field.name}`":
            column_exprs[field.name] = expr(value)

    reject_columns = ("reject_reason", "raw")
    existing_reason, existing_raw = (
        name if name in source_types else "string(NULL)" for name in reject_columns
    )
    source_columns = ", ".join(
        f"`{name}`" for name in source_types if name not in reject_columns
    )
    reason = f"coalesce({', '.join([existing_reason, *checks])})"
    raw = f"nvl2({reason}, coalesce({existing_raw}, to_json(struct({source_columns}))), NULL)"
    return df.withColumns(
        {**column_exprs, "reject_reason": expr(reason), "raw": expr(raw)}
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation by `conform` or a parser."""
    return df.filter("reject_reason IS NULL").drop("reject_reason", "raw")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows rejected by `conform` or a parser."""
    return df.filter("reject_reason IS NOT NULL")


def check_schema(schema: StructType, spec: TableSpec) -> None:
    """Raise SchemaMismatch unless `schema` has exactly the declared columns and types."""
    actual, expected = (
        {field.simpleString() for field in struct} for struct in (schema, spec.schema)
    )
    if actual != expected:
        raise SchemaMismatch(
            f"{spec.name} lacks {sorted(expected - actual)} and has extra {sorted(actual - expected)}"
        )


def _conform_field_sql(
    field: StructField, source_type: DataType | None, default: str | None
) -> tuple[str, list[str]]:
    """Return SQL for a column's conformed value and for the checks that yield its reject reasons."""
    column = f"`{field.name}`"
    target_type = field.dataType.simpleString()
    value, checks = column, []
    if source_type is None:
        value = f"CAST(NULL AS {target_type})"
    elif source_type.simpleString() != target_type:
        value = f"try_cast({column} AS {target_type})"
        is_lossy = f"{column} IS NOT NULL AND {value} IS NULL"
        if isinstance(source_type, FractionalType) and isinstance(
            field.dataType, IntegralType
        ):
            is_lossy += f" OR {value} != {column}"
        checks.append(f"if({is_lossy}, 'bad_type:{field.name}', NULL)")
    if default is not None:
        value = f"coalesce({value}, CAST({default} AS {target_type}))"
    elif not field.nullable:
        checks.append(f"if({value} IS NULL, 'missing:{field.name}', NULL)")
    return value, checks
