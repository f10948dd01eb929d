"""The dated history of each player's nickname, club, position and status, while market responses arrive.

Follows the snapshot records that ``ingest.start_snapshot_ingest`` commits (invalid snapshots are set
aside there). Each batch adds what its snapshots say of each player; the periods are cut from all of
that by time, so a late snapshot changes them as if it had come in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoutline.operators.market_views import player_observations, player_periods
from scoutline.sources import market
from scoutline.streaming.batches import BatchTables, follow_records

PERIOD_TABLES = {
    "observations": "atleta_id bigint, snapshot_id bigint, fetched_at timestamp, apelido string, clube_id int, posicao_id int, status_id int"
}


def add_to_periods(tables: BatchTables, batch: int, records: DataFrame) -> None:
    """Adds the snapshot records of one batch."""
    tables.extend(batch, lambda store: store("observations", player_observations(market.rows_of_records(records))))


def market_periods(tables: BatchTables) -> DataFrame:
    """The periods as of the last batch."""
    return player_periods(tables.read("observations"))


def start_market_periods(
    spark: SparkSession, records_dir: str, tables_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the periods in ``tables_dir`` up to date with the committed snapshot records. Read them
    with ``market_periods(BatchTables(spark, tables_dir, PERIOD_TABLES))``."""
    tables = BatchTables(spark, tables_dir, PERIOD_TABLES)
    return follow_records(spark, records_dir, checkpoint_dir, lambda number, batch: add_to_periods(tables, number, batch), available_now)
