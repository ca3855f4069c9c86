"""Write Parquet tables to a job's output folder."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.sources.tables import table_path


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table `name` with `rows` and read it back."""
    path = table_path(folder, name)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_daily_table(
    rows: DataFrame, folder: str, name: str, day: date | None = None
) -> DataFrame:
    """Write `rows` partitioned by the `day` column and read the whole table back.

    If `day` is given, only that partition is overwritten, even if this leaves it empty. The new
    partition is staged and swapped in on commit, so a failed write preserves the old one. The
    rebalance hint coalesces a small partition into one file and splits a skewed one across tasks.
    """
    path = table_path(folder, name)
    df = rows if day is None else rows.filter(F.col("day") == day)
    if day is not None and df.isEmpty():
        df.limit(0).drop("day").write.parquet(
            f"{path}/day={day.isoformat()}", mode="overwrite"
        )
    else:
        writer = df.hint("rebalance", "day").write.partitionBy("day")
        overwrite_mode = "static" if day is None else "dynamic"
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            path, mode="overwrite"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
