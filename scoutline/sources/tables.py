"""The stored parquet tables, one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAYER_ROUNDS = "player_rounds"
ROUND_FILES = "round_files"
MARKET_SNAPSHOTS = "market_snapshots"
CLUB_DIRECTORY = "club_directory"

# Columns of the raw round table, in the order of the stored table.
RAW_COLUMNS = (
    "year", "rodada_id", "atleta_id", "apelido", "clube_id", "posicao_id", "status_id",
    "pontos_num", "preco_num", "variacao_num", "media_num", "jogos_num", "entrou_em_campo",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def player_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYER_ROUNDS)


def round_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROUND_FILES)


def market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MARKET_SNAPSHOTS)


def club_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLUB_DIRECTORY)


def table_state(table: DataFrame) -> int | None:
    """A number that changes when files of a stored table are added, removed or rewritten."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    return table.select(file).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
