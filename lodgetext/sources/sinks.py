"""Writing job outputs.

Every job run writes into a fresh run folder (see ``tables.new_run_dir``), so writes never
replace earlier output and a rerun after a failure starts clean.  Tables are Parquet unless a
caller asks for CSV; written tables are read back so that later steps start from storage
instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write a table as Parquet; ``partitions`` coalesces small results into few files."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partitions: int | None = None) -> DataFrame:
    write_table(df, path, partitions)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Headed UTF-8 CSV that reads back to the same rows.

    Values are quoted where needed with inner quotes doubled, outer spaces are kept, an empty
    string is written as "" and a null as an empty unquoted field, so the two stay distinct.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path
