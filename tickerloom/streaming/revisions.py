"""Helpers for results that late data can retract, using `withdrawn` as a soft-delete flag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tickerloom.lake import Lake
from tickerloom.schemas import TableSpec


def read_active_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read a table, excluding withdrawn rows."""
    return lake.table(spec).read().filter("NOT withdrawn").drop("withdrawn")


def compute_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the inserts, updates and soft deletes that turn `before` into `after`."""
    value_struct = struct(
        *(name for name in spec.columns if name not in (*spec.keys, "withdrawn"))
    )
    return (
        before.select(*spec.keys, value_struct.alias("old"))
        .join(
            after.select(*spec.keys, value_struct.alias("new")), list(spec.keys), "full"
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *spec.keys, "coalesce(new, old) AS latest", "new IS NULL AS withdrawn"
        )
        .select(*spec.keys, "latest.*", "withdrawn")
    )
