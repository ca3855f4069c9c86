"""Compute row-level changes between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with `old` and `new` value structs and the `change` type."""
    values = F.struct(*(column for column in old_df.columns if column not in key_cols))
    return (
        old_df.select(*key_cols, values.alias("old"))
        .join(new_df.select(*key_cols, values.alias("new")), list(key_cols), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "*",
            """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update'
               END AS change""",
        )
    )
