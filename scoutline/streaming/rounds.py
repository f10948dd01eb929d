"""The curated table and the quality report, kept up to date while round files arrive.

Both streams follow the file records that ``ingest.start_round_file_ingest`` commits (quarantined
lines stay in those) and only ever add rows to their tables.

**Curated rows.** The keys of the current season only grow, so a row that curation has let in
stays in. A played row whose club or nickname isn't current yet waits; once a file lists the
missing one, the waiting rows with it are let in. They are looked for among the rows of the new
nicknames only, unless a new club has turned up. The removal of players whose running averages
have a mean of zero can change with every file, so each batch adds its players' sums, and readers
leave out the players whose sums come to zero.

**Quality.** Each batch adds the counts of its rows to those of the report. To recognise copies of
rows in earlier files, the distinct rows of the same seasons are kept and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.names import normal_nickname
from scoutline.operators import curation, quality
from scoutline.sources import round_csv
from scoutline.sources.tables import RAW_COLUMNS
from scoutline.streaming.batches import BatchTables, follow_records

_ROW_TYPES = {"year": "int", **dict(round_csv.ROW_SCHEMA)}
_LINE = "path string, line_no int"
_RAW = ", ".join(f"{name} {_ROW_TYPES[name]}" for name in RAW_COLUMNS)
#: Parts that waiting rows are dealt to by nickname.
_BUCKETS = 64

CURATED_TABLES = {
    "clubs": "_club int",
    "nicknames": "_nick string, apelido_norm string",
    "waiting": f"{_LINE}, {_RAW}, bucket int",
    "curated": ", ".join([_LINE, *(f"{name} {kind}" for name, kind in curation.CURATED_SCHEMA)]),
    "sums": "apelido string, atleta_id bigint, present bigint, total decimal(38,12)",
}
QUALITY_TABLES = {
    "rows": _RAW,
    "counts": "year int, rodada_id int, " + ", ".join(f"{name} bigint" for name in quality.REPORT_COUNTS),
}


def _bucket(nickname: str) -> Column:
    return F.pmod(F.xxhash64(nickname), F.lit(_BUCKETS)).cast("int")


def _unknown(found: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows of ``found`` whose ``key`` isn't in ``known``, null matching null."""
    known = known.select(F.col(key).alias("_known"))
    return found.join(known, found[key].eqNullSafe(known["_known"]), "left_anti")


def add_to_curated(tables: BatchTables, batch: int, records: DataFrame, current_season: int = curation.CURRENT_SEASON) -> None:
    """Brings the curated table up to date with the file records of one batch."""
    rows = round_csv.rows_of_records(records)
    columns = ["path", "line_no", *RAW_COLUMNS]

    def write(store) -> None:
        current = rows.filter(F.col("year") == current_season)
        clubs, nicknames = tables.read("clubs"), tables.read("nicknames")
        found = current.select(F.col("clube_id").alias("_club")).distinct()
        new_clubs = store("clubs", _unknown(found, clubs, "_club"))
        found = current.select(F.col("apelido").alias("_nick")).distinct()
        new_nicknames = store("nicknames", _unknown(found, nicknames, "_nick").withColumn("apelido_norm", normal_nickname("_nick")))
        waiting = tables.read("waiting")
        if new_clubs.isEmpty():
            buckets = [row["bucket"] for row in new_nicknames.select(_bucket("_nick").alias("bucket")).distinct().collect()]
            waiting = waiting.filter(F.col("bucket").isin(buckets))
        woken = curation.flag_current(waiting, curation.CurrentKeys(new_clubs, new_nicknames))
        woken = woken.filter(F.col("club_current") | F.col("nickname_current")).select(*columns, F.lit(False).alias("arrived"))
        arrived = rows.filter(curation.played()).select(*columns, F.lit(True).alias("arrived"))
        keys = curation.CurrentKeys(clubs.union(new_clubs), nicknames.union(new_nicknames))
        judged = curation.flag_current(arrived.union(woken), keys)
        admitted = F.col("club_current") & F.col("nickname_current")
        store("waiting", judged.filter(~admitted & F.col("arrived")).select(*columns, _bucket("apelido").alias("bucket")), "bucket")
        shaped = curation.shape_curated(curation.clean_doubles(judged.filter(admitted)), keep=("path", "line_no"))
        curated = store("curated", shaped.select("path", "line_no", *curation.CURATED_COLUMNS))
        store("sums", curation.player_sums(curated).drop("rows"))

    tables.extend(batch, write)


def curated_rounds(tables: BatchTables) -> DataFrame:
    """The curated table as of the last batch, each row with its ``path`` and ``line_no``."""
    sums = tables.read("sums").groupBy(*curation.PLAYER_KEY).agg(F.sum("present").alias("present"), F.sum("total").alias("total"))
    zero = sums.filter(curation.zero_mean()).select(*curation.PLAYER_KEY)
    curated = tables.read("curated")
    return curated.join(zero, list(curation.PLAYER_KEY), "left_anti").select(*curated.columns)


def add_to_quality(tables: BatchTables, batch: int, records: DataFrame) -> None:
    """Adds the file records of one batch to the quality report."""

    def write(store) -> None:
        arrived = quality.distinct_rows_with_copies(round_csv.rows_of_records(records)).withColumn("first", F.lit(1))
        # as many as there are season folders
        years = [row["year"] for row in records.select("year").distinct().collect()]
        earlier = tables.read("rows").filter(F.col("year").isin(years)).withColumns({"copies": F.lit(0).cast("bigint"), "first": F.lit(0)})
        merged = arrived.unionByName(earlier).groupBy(*RAW_COLUMNS).agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
        merged = merged.filter(F.col("copies") > 0)
        store("rows", merged.filter(F.col("first") == 1).select(*RAW_COLUMNS), "year")
        store("counts", quality.quality_counts(merged, "first"))

    tables.extend(batch, write)


def round_quality(tables: BatchTables) -> DataFrame:
    """The quality report as of the last batch: one row for each season and round."""
    counts = tables.read("counts")
    return counts.groupBy("year", "rodada_id").agg(*[F.sum(name).cast("bigint").alias(name) for name in quality.REPORT_COUNTS])


def start_curated_rounds(
    spark: SparkSession, records_dir: str, tables_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the curated table in ``tables_dir`` up to date with the committed file records. Read it
    with ``curated_rounds(BatchTables(spark, tables_dir, CURATED_TABLES))``."""
    tables = BatchTables(spark, tables_dir, CURATED_TABLES)
    return follow_records(spark, records_dir, checkpoint_dir, lambda number, batch: add_to_curated(tables, number, batch), available_now)


def start_round_quality(
    spark: SparkSession, records_dir: str, tables_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the quality report in ``tables_dir`` up to date with the committed file records. Read it
    with ``round_quality(BatchTables(spark, tables_dir, QUALITY_TABLES))``."""
    tables = BatchTables(spark, tables_dir, QUALITY_TABLES)
    return follow_records(spark, records_dir, checkpoint_dir, lambda number, batch: add_to_quality(tables, number, batch), available_now)
