"""Tables and working files of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.plans.output import write_job_table
from scoutline.session import show_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: lineage ends here, and
    later joins plan with its stored size."""
    return write_job_table(df, "llm", name)


def with_workers_ready(df: DataFrame) -> DataFrame:
    """``df``, with its session set for Python tasks over long texts: they get 1000 rows at a
    time, and find this package where the driver has it, unless it is installed."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    show_package(df.sparkSession)
    return df


def text_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the UTF-8 bytes of the text, null as empty."""
    return with_workers_ready(docs).select(key, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
