"""Round CSV files: classification by path, CSV parsing, quarantine and audit.

A round file arrives as one row holding its path and whole text (from the
stored ``round_files`` table, or read from storage with ``read_round_files``).
Each file is parsed inside its own row: the text is split into lines, the
header is read once, and every data line is split on the commas outside
double quotes. Columns are then picked **by name** from each file's own
header, so files whose headers differ in order, prefix or column set line up
without any shuffle; the work grows with the number of lines and never moves a
file between tasks.

Parsing rules: a leading byte-order mark is ignored; lines end with LF or CRLF;
'atletas.' is removed from every header name and empty names are ignored;
values are not trimmed; the tokens listed in ``NULL_TOKENS`` read as null;
integer columns accept a whole decimal such as ``123.0``; unparsable values
are null; the played flag is true for 'true' in any case or 1 and false for
'false' or 0. Short lines are padded with nulls; lines with more fields than
their header are quarantined instead of returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

PREFIX = "atletas."
# Values read as missing.
NULL_TOKENS = ("", "NA", "nan", "NaN", "None", "N/A", "null")
DEFAULT_SEASONS = tuple(range(2018, 2025))
ROUNDS = (1, 38)
CURRENT_ROUND_FILE = "rodada-14.csv"
CURRENT_SEASON = 2024

# Output columns of the raw round rows, with their types, after path, line_no, year.
ROW_SCHEMA = (
    ("apelido", "string"),
    ("atleta_id", "bigint"),
    ("rodada_id", "int"),
    ("clube_id", "int"),
    ("posicao_id", "int"),
    ("status_id", "int"),
    ("pontos_num", "double"),
    ("preco_num", "double"),
    ("variacao_num", "double"),
    ("media_num", "double"),
    ("jogos_num", "int"),
    ("entrou_em_campo", "boolean"),
)
ROW_COLUMNS = ("path", "line_no", "year", *(n for n, _ in ROW_SCHEMA))

_SEASON_PATH = r"^(.*)/data/([0-9]{4})/([^/]+)$"
_ROUND_NAME = r"^rodada-(0|[1-9][0-9]*)\.csv$"
# One field after its comma: quoted runs and runs without commas, read once from left to right.
_FIELD = r',((?:"[^"]*+(?:"|$)|[^,"]++)*+)'
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_round_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Round files from storage as (path, modified_at, content), one row per file.

    ``paths`` are globs such as ``<root>/*/data/{2023,2024}/*.csv``; choosing the
    season folders in the glob prunes the listing itself.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def season_glob(root: str, seasons: Iterable[int]) -> str:
    """Glob of the round files of the listed seasons under every export of ``root``."""
    return f"{root.rstrip('/')}/*/data/{{{','.join(str(s) for s in sorted(set(seasons)))}}}/rodada-*.csv"


def _below(folder: str) -> Column:
    """A file's path relative to ``folder``. File paths come as addresses, in which a space is %20 and
    a plus sign stands for itself."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inner = f"{urlparse(folder).path if '://' in folder else folder}".rstrip("/") + "/"
    return F.substring(path, F.instr(path, inner) + len(inner), F.length(path)).alias("path")


def _round_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "rodada-*.csv")


def read_round_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The round files anywhere below ``folder`` as (path, modified_at, content), the path relative to
    the folder. Season folders that don't exist are no error as long as ``folder`` does."""
    files = _round_reader(spark).text(folder, wholetext=True)
    return files.select(_below(folder), F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("content"))


def list_round_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of the same files, without reading them."""
    return _round_reader(spark).format("binaryFile").load(folder).select(_below(folder))


def missing_files(files: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS, rounds: tuple[int, int] = ROUNDS) -> DataFrame:
    """The rounds of the listed seasons for which an export has no file among the classified ``files``:
    ``export``, ``season``, ``round``."""
    found = files.select(F.regexp_extract("path", _SEASON_PATH, 1).alias("export"), "season", "round").filter("export != ''")
    every = found.select("export").distinct().select(
        "export", F.explode(F.array(*map(F.lit, sorted(set(seasons))))).alias("season")
    ).select("export", "season", F.explode(F.sequence(F.lit(rounds[0]), F.lit(rounds[1]))).alias("round"))
    return every.join(found, ["export", "season", "round"], "left_anti")


def classify(files: DataFrame) -> DataFrame:
    """Add ``season`` (four-digit season folder, else null), ``file_name``,
    ``round`` (r of an exact rodada-<r>.csv name, else null) and ``is_current``
    (the current-round file directly under an export folder)."""
    season_txt = F.regexp_extract("path", _SEASON_PATH, 2)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    round_txt = F.regexp_extract(name, _ROUND_NAME, 1)
    in_season = F.col("path").rlike(_SEASON_PATH)
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    current = (
        (name == CURRENT_ROUND_FILE)
        & ~in_season
        & (parent != "")
        & ~parent.rlike(r"(^|/)data$")
    )
    return files.withColumns(
        {
            "season": F.when(in_season, season_txt.cast("int")),
            "file_name": name,
            "round": F.when(round_txt != "", round_txt.try_cast("int")),
            "is_current": current,
        }
    )


def round_file_filter(seasons: Iterable[int] = DEFAULT_SEASONS, rounds: tuple[int, int] = ROUNDS) -> Column:
    """Files read as season rounds: an exact rodada-<r>.csv of a listed season, r in range."""
    lo, hi = rounds
    return F.col("season").isin(sorted(set(seasons))) & F.col("round").between(lo, hi)


def history_file_filter(seasons: Iterable[int] | None = None) -> Column:
    """Every file of a season folder, whatever its name; optionally listed seasons only."""
    cond = F.col("season").isNotNull()
    if seasons is not None:
        cond = cond & F.col("season").isin(sorted(set(seasons)))
    return cond


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _split_fields(line: Column) -> Column:
    """CSV fields of one line, quotes removed; lines without quotes take the fast path."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    raw = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)
    return F.transform(raw, _unquote)


def parse_files(files: DataFrame) -> DataFrame:
    """Per file: header line, header names, header field count and the data lines
    with their fields (line_no is 1-based; the header is line 1; empty lines are
    skipped). Each step is its own projection so that no split is repeated."""
    text = F.regexp_replace(F.coalesce(F.col("content"), F.lit("")), "^\ufeff", "")
    split = files.withColumn("_lines", F.split(text, "\r?\n", -1)).drop("content")
    first = split.withColumn("_first", F.get("_lines", 0)).withColumn("_hdr", _split_fields(F.col("_first")))
    numbered = F.transform(
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
        lambda l, i: F.struct((i + 2).cast("int").alias("line_no"), l.alias("line")),
    )
    data = F.transform(
        F.filter(numbered, lambda e: e["line"] != ""),
        lambda e: F.struct(e["line_no"], e["line"], _split_fields(e["line"]).alias("fields")),
    )
    return first.select(
        *[c for c in split.columns if c != "_lines"],
        F.when(F.col("_first") != "", F.col("_first")).alias("header"),
        F.transform("_hdr", lambda n: F.replace(n, F.lit(PREFIX), F.lit(""))).alias("names"),
        F.size("_hdr").alias("expected"),
        data.alias("data"),
    )


def _whole(v: Column, typ: str) -> Column:
    exact = v.try_cast("bigint")
    dec = v.try_cast("decimal(38,10)")
    via_dec = F.when(dec == F.floor(dec), dec.try_cast("bigint"))
    return F.coalesce(exact, via_dec).try_cast(typ)


def _double(v: Column) -> Column:
    return F.when(v.rlike(NUMBER), v.try_cast("double"))


def _flag(v: Column) -> Column:
    low = F.lower(v)
    num = _double(v)
    return F.when((low == "true") | (num == 1), F.lit(True)).when((low == "false") | (num == 0), F.lit(False))


def typed(v: Column, typ: str) -> Column:
    """A raw field converted to ``typ`` under the parsing rules."""
    if typ == "string":
        return v
    if typ == "double":
        return _double(v)
    if typ == "boolean":
        return _flag(v)
    return _whole(v, typ)


def _lines(parsed: DataFrame) -> DataFrame:
    return parsed.select("*", F.explode("data").alias("_l")).drop("data")


def rows_from(parsed: DataFrame, year: Column | None = None) -> DataFrame:
    """Raw round rows of the parsed files; quarantined lines are left out.

    Column positions are looked up once per file from its header; each line then
    only indexes its fields. ``year`` defaults to the season folder of the file.
    """
    positions = parsed.select(
        "*", *[F.array_position("names", F.lit(n)).cast("int").alias(f"_at_{n}") for n, _ in ROW_SCHEMA]
    )
    lines = _lines(positions).filter(F.size("_l.fields") <= F.col("expected"))

    def raw(name: str) -> Column:
        at = F.col(f"_at_{name}")
        v = F.when(at > 0, F.get(F.col("_l.fields"), at - 1))
        return F.when(~v.isin(*NULL_TOKENS), v).alias(name)

    strings = lines.select(
        "path",
        F.col("_l.line_no").alias("line_no"),
        (F.col("season") if year is None else year).cast("int").alias("year"),
        *[raw(n) for n, _ in ROW_SCHEMA],
    )
    return strings.select("path", "line_no", "year", *[typed(F.col(n), t).alias(n) for n, t in ROW_SCHEMA])


def file_records(parsed: DataFrame, read: Column, year: Column | None = None) -> DataFrame:
    """One record per file holding everything the loaders derive from it: the
    audit fields, its returned rows and its quarantined lines as arrays. This
    is the unit a stream appends, so a file's rows, quarantine and audit are
    committed together."""
    positions = parsed.select(
        "*", *[F.array_position("names", F.lit(n)).cast("int").alias(f"_at_{n}") for n, _ in ROW_SCHEMA]
    )
    season_year = (F.col("season") if year is None else year).cast("int")

    def row(e: Column) -> Column:
        values = []
        for n, t in ROW_SCHEMA:
            at = F.col(f"_at_{n}")
            v = F.when(at > 0, F.get(e["fields"], at - 1))
            values.append(typed(F.when(~v.isin(*NULL_TOKENS), v), t).alias(n))
        return F.struct(e["line_no"].alias("line_no"), *values)

    good = F.filter("data", lambda e: F.size(e["fields"]) <= F.col("expected"))
    bad = F.filter("data", lambda e: F.size(e["fields"]) > F.col("expected"))
    audited = positions.withColumns({"_good": good, "_bad": bad})
    status = F.when(read & (F.size("_good") > 0), F.lit("loaded")).when(read, F.lit("empty")).otherwise(F.lit("ignored"))
    return audited.select(
        "path",
        "modified_at",
        F.col("season").cast("int").alias("season"),
        F.col("round").cast("int").alias("round"),
        season_year.alias("year"),
        status.alias("status"),
        F.when(read, F.size("_good")).otherwise(0).cast("bigint").alias("rows"),
        F.when(read, F.size("_bad")).otherwise(0).cast("bigint").alias("quarantined"),
        F.when(read, F.transform("_good", row)).otherwise(F.array().cast(_ROWS_TYPE)).alias("round_rows"),
        F.when(read, F.transform("_bad", lambda e: F.struct(
            e["line_no"].alias("line_no"), F.size(e["fields"]).cast("int").alias("fields"),
            F.col("expected").cast("int").alias("expected"), e["line"].alias("line"),
        ))).otherwise(F.array().cast(_BAD_TYPE)).alias("quarantine"),
    )


def rows_of_records(records: DataFrame) -> DataFrame:
    """The raw round rows held by file records."""
    return records.select("path", "year", F.inline("round_rows")).select(*ROW_COLUMNS)


def audit_of_records(records: DataFrame) -> DataFrame:
    """One row per file: season, round, status, returned rows and quarantined lines."""
    return records.select("path", "season", "round", "status", "rows", "quarantined")


def quarantine_of_records(records: DataFrame) -> DataFrame:
    """The quarantined lines held by file records."""
    return records.select("path", F.inline("quarantine"))


_ROWS_TYPE = "array<struct<line_no:int," + ",".join(f"{n}:{t}" for n, t in ROW_SCHEMA) + ">>"
_BAD_TYPE = "array<struct<line_no:int,fields:int,expected:int,line:string>>"


def quarantined_from(parsed: DataFrame) -> DataFrame:
    """Lines with more fields than their header, kept aside with both counts."""
    return (
        _lines(parsed)
        .filter(F.size("_l.fields") > F.col("expected"))
        .select(
            "path",
            F.col("_l.line_no").alias("line_no"),
            F.size("_l.fields").cast("int").alias("fields"),
            F.col("expected").cast("int").alias("expected"),
            F.col("_l.line").alias("line"),
        )
    )


def audit_from(parsed: DataFrame, read: Column) -> DataFrame:
    """One row per file: season, round, status, returned rows and quarantined lines.

    Counts come from each file's own line array, so the audit needs no shuffle.
    """
    good = F.size(F.filter("data", lambda e: F.size(e["fields"]) <= F.col("expected")))
    bad = F.size(F.filter("data", lambda e: F.size(e["fields"]) > F.col("expected")))
    status = F.when(read & (good > 0), F.lit("loaded")).when(read, F.lit("empty")).otherwise(F.lit("ignored"))
    return parsed.select(
        "path",
        F.col("season").cast("int").alias("season"),
        F.col("round").cast("int").alias("round"),
        status.alias("status"),
        F.when(read, good).otherwise(0).cast("bigint").alias("rows"),
        F.when(read, bad).otherwise(0).cast("bigint").alias("quarantined"),
    )


def load_round_files(files: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS) -> DataFrame:
    """Raw rows of the rodada-1..38 files of the listed seasons."""
    return rows_from(parse_files(classify(files).filter(round_file_filter(seasons))))


def load_history_files(files: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Raw rows of every file of the season folders (optionally listed seasons)."""
    return rows_from(parse_files(classify(files).filter(history_file_filter(seasons))))


def load_current_round(files: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Raw rows of the current-round file of each export, all tagged with ``season``."""
    return rows_from(parse_files(classify(files).filter(F.col("is_current"))), year=F.lit(season))


def quarantined_rows(files: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS) -> DataFrame:
    """Quarantined lines of the files ``load_round_files`` reads."""
    return quarantined_from(parse_files(classify(files).filter(round_file_filter(seasons))))


def round_file_audit(files: DataFrame, seasons: Iterable[int] = DEFAULT_SEASONS) -> DataFrame:
    """Status of every file of the round folders under the season-round rules."""
    classified = classify(files)
    return audit_from(parse_files(classified), round_file_filter(seasons))


def header_variants(files: DataFrame) -> DataFrame:
    """Distinct header lines of the files with non-empty content, with their columns,
    whether any name carries the prefix, and how many files share them."""
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    header = F.regexp_extract(text, r"^([^\r\n]*)", 1)
    per_file = files.filter(F.col("content").isNotNull() & (F.col("content") != "")).select(header.alias("header"))
    grouped = per_file.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    fields = _split_fields(F.col("header"))
    return grouped.select(
        "header",
        F.transform(fields, lambda n: F.replace(n, F.lit(PREFIX), F.lit(""))).alias("columns"),
        F.exists(fields, lambda n: n.startswith(PREFIX)).alias("prefixed"),
        "files",
    )
