"""Jobs over the stored market snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators import curation, market_views
from scoutline.plans.output import write_table
from scoutline.session import new_output_dir
from scoutline.sources import market
from scoutline.sources.tables import market_snapshots, player_rounds


def ingest_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rows of the valid snapshots, written with the quarantined snapshots."""
    out = new_output_dir(spark, "ingest_market_snapshots")
    records = write_table(market.snapshot_records(market_snapshots(spark, data_dir)), f"{out}/records")
    write_table(market.rejections_of_records(records), f"{out}/rejected")
    return write_table(market.rows_of_records(records), f"{out}/market_rows")


def flatten_market_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flattened entry of every market element as (key, JSON value)."""
    return market.flatten_elements(market_snapshots(spark, data_dir))


def market_rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that ingestion rejects, with the reason."""
    return market.rejected_snapshots(market_snapshots(spark, data_dir))


def market_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the state from the most recently fetched snapshot."""
    return market_views.latest_state(market.ingest(market_snapshots(spark, data_dir)))


def market_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's price from snapshot to snapshot, with the change."""
    return market_views.price_moves(market.ingest(market_snapshots(spark, data_dir)))


def market_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed players per market status in every valid snapshot."""
    return market_views.status_counts(market.ingest(market_snapshots(spark, data_dir)))


def market_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid snapshots repeating an earlier body exactly."""
    return market_views.duplicate_snapshots(market_snapshots(spark, data_dir))


def market_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest market price beside each player's curated history of all seasons."""
    state = market_views.latest_state(market.ingest(market_snapshots(spark, data_dir)))
    return market_views.history_join(state, curation.curate(player_rounds(spark, data_dir)))
