"""Tables that a stream extends batch by batch, each batch exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.streaming.ingest import landing_stream

_LOG_SCHEMA = "batch bigint, part string, whole boolean"


class BatchTables:
    """Tables below one folder that grow by one part with every micro-batch.

    A batch writes its rows into parts of its own and is then entered in a log. Readers see
    the parts of logged batches only, so a batch that failed halfway leaves no trace, and a
    batch that runs again after it was logged is skipped. Nothing is ever overwritten.

    ``schemas`` maps each table's name to its columns. One stream may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(f"{self.folder}/log")

    def _logged(self) -> list:
        """The log's entries from the last that holds all earlier ones, oldest first."""
        entries = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.folder}/log").collect()
        entries.sort(key=lambda entry: (entry["batch"], entry["whole"]))
        start = max((i for i, entry in enumerate(entries) if entry["whole"]), default=0)
        return entries[start:]

    def _parts(self, table: str, parts: list[str]) -> DataFrame:
        columns = self.schemas[table]
        if not parts:
            return self.spark.createDataFrame([], columns)
        found = self.spark.read.schema(f"{columns}, part string").parquet(f"{self.folder}/{table}")
        return found.filter(F.col("part").isin(parts)).drop("part")

    def read(self, table: str) -> DataFrame:
        """All rows of ``table`` that logged batches wrote."""
        return self._parts(table, [entry["part"] for entry in self._logged()])

    def _log(self, batch: int, part: str, whole: bool) -> None:
        entry = self.spark.createDataFrame([(batch, part, whole)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def extend(self, batch: int, write: Callable[[Callable[..., DataFrame]], None]) -> None:
        """Runs ``write`` and logs the batch. ``write`` gets a function that stores rows as this
        batch's part of a table, ``(table, rows, *partition columns)``, and returns them as stored."""
        if any(entry["batch"] >= batch for entry in self._logged()):
            return
        part = uuid.uuid4().hex

        def store(table: str, rows: DataFrame, *by: str) -> DataFrame:
            rows.write.partitionBy(*by).parquet(f"{self.folder}/{table}/part={part}")
            return self._parts(table, [part])

        write(store)
        self._log(batch, part, False)

    def compact(self, partitioned: Mapping[str, str] | None = None) -> None:
        """Gathers all parts of each table into one, so that readers list fewer files. To be called
        between batches; ``partitioned`` names the partition column of tables that have one."""
        logged = self._logged()
        if len(logged) < 2:
            return
        part = uuid.uuid4().hex
        for table in self.schemas:
            by = [(partitioned or {})[table]] if table in (partitioned or {}) else []
            self.read(table).write.partitionBy(*by).parquet(f"{self.folder}/{table}/part={part}")
        self._log(logged[-1]["batch"], part, True)


def follow_records(
    spark: SparkSession, records_dir: str, checkpoint_dir: str, add: Callable[[int, DataFrame], None], available_now: bool = True
) -> StreamingQuery:
    """Calls ``add`` with the number and the rows of every batch of records committed to ``records_dir``."""
    records = landing_stream(spark, records_dir, spark.read.parquet(records_dir).schema)
    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, number: add(number, batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
