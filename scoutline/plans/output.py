"""Writing job results to the shared folder and reading them back.

A written table cuts the lineage, so a lost executor costs at most the stage
that writes it, and later readers start from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoutline.session import new_output_dir


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (a folder this run created) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_job_table(df: DataFrame, job: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write one output table of a job into a fresh run folder."""
    return write_table(df, f"{new_output_dir(df.sparkSession, job)}/{table}", partition_by)
