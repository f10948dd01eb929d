"""scoutline: fantasy-football player analytics on Spark.

The library loads per-round player statistics (as delivered round CSV files or
as a curated parquet table) and market snapshots of the player-market
endpoint, curates them into the played rows of current players, ranks players
by points per unit of price, computes exploration statistics, and trains,
saves and applies a regression forest of round points -- all as Spark
DataFrame jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
