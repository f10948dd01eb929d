"""Web archives (WARC) that can be read record by record.

Some crawlers compress a whole archive as one gzip stream, which can only be read from its
start. The normaliser here inflates such a stream once, rewrites every record as a gzip member
of its own, and writes an index of the members' offsets beside the archive (one line a record:
offset, length, record type and record id). Tools can then seek to any record.

Pages are archived with one record each. A page whose payload another page has too is written
as a revisit of that page, without the payload.

Archives lie in the shared folder, under names of their own; the tables returned list the files
of finished tasks only, so what a lost or doubled task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, read_table, with_workers_ready
from scoutline.session import new_output_dir

#: Smaller payloads are always written whole.
MIN_REVISIT_BYTES = 100
#: Payload bytes after which a task starts its next archive.
ARCHIVE_BYTES = 64 << 20
INDEX_SUFFIX = ".idx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 20
#: Printable ASCII but the space: what a header may hold of an address.
_URL_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def _local(uri: str) -> str:
    """The path of a shared folder as files see it."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"archives need a mounted shared folder, not {uri}")
    return unquote(parts.path)


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _record(row, written_at: str) -> bytes:
    """One whole record; the HTTP header tells the payload's length in revisits too."""
    revisit = row.revisit
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row.payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(row.page_id)}",
        f"WARC-Date: {written_at}",
        f"WARC-Target-URI: {quote(row.url or '', safe=_URL_SAFE)}",
        f"WARC-Payload-Digest: sha256:{row.digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(row.first_id)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _new_file(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    return os.path.join(folder, f"pages-{os.urandom(8).hex()}.warc.gz")


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id`` as text, ``url``, ``payload`` (UTF-8), its ``digest``, and ``revisit`` with the
    smallest ``page_id`` of an equal payload in ``first_id``. Pages are matched by ids and digests alone;
    payloads are only moved if the table of revisits is too large to broadcast."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    told = full.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    firsts = told.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    firsts = kept(firsts.where("n > 1").drop("n"), "first_pages")
    again = told.join(firsts, "digest").where("NOT page_id <=> first_id").distinct()
    again = kept(again.select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "first_id"), "revisits")
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("digest") == F.col("again_digest"))
    return full.join(again, same, "left").select(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "payload",
        "digest",
        F.col("again_digest").isNotNull().alias("revisit"),
        F.col("first_id").cast("string").alias("first_id"),
    )


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archives every page into ``folder`` and returns the files written (``file``, ``records``).
    Each file is a single gzip stream.

    A null or empty ``html`` is an empty payload, a null ``url`` an empty address. Rows that
    repeat the smallest ``page_id`` of their payload are written whole like the first."""
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, out, records, size = "", None, 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    file, records, size = _new_file(folder), 0, 0
                    out = gzip.open(file, "wb", compresslevel=6)
                out.write(_record(row, written_at))
                records, size = records + 1, size + len(row.payload)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [file], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [file], "records": [records]})

    return kept(with_workers_ready(with_revisits(pages)).mapInPandas(run, "file string, records long"), "archives")


def _read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next record's header, as written and by lower-case name; empty at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record starts with {line[:40]!r}")
    head, names = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends inside a record's header")
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        names[name.strip().lower()] = value.strip()
    return b"".join(head) + b"\r\n", names


def normalise_archive(source: str, target: str) -> int:
    """Rewrites the archive ``source``, compressed in whatever pieces, as ``target`` with one gzip
    member for each record, and writes the index beside it. Returns the number of records.
    The source is inflated once and in small pieces, so records may be of any length."""
    records = 0
    with gzip.open(source, "rb") as stream, open(target, "wb") as out, open(target + INDEX_SUFFIX, "w") as index:
        while True:
            head, names = _read_head(stream)
            if not head:
                return records
            start, member = out.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(member.compress(head))
            left = int(names["content-length"])
            while left:
                piece = stream.read(min(left, _PIECE))
                if not piece:
                    raise EOFError(f"{source} ends inside a record")
                out.write(member.compress(piece))
                left -= len(piece)
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            index.write(f"{start}\t{out.tell() - start}\t{names.get('warc-type', '')}\t{names.get('warc-record-id', '')}\n")
            records += 1


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.select("file").repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalises every ``file`` of ``archives`` into ``folder``, one task for each, and returns the
    new files (``file``, ``records``). An empty table gives none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["file"]:
                target = _new_file(folder)
                yield pd.DataFrame({"file": [target], "records": [normalise_archive(source, target)]})

    return kept(_one_task_each(archives).mapInPandas(run, "file string, records long"), "archives")


def read_member(archive: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header and block of the record at ``offset``, without reading any other."""
    archive.seek(offset)
    record = gzip.decompress(archive.read(length))
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    names = {name.strip().lower(): value.strip() for name, _, value in lines}
    return names, rest[: int(names["content-length"])]


def _page(names: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    told = names["warc-payload-digest"].removeprefix("sha256:")
    length = int(http.lower().split(b"content-length:")[1].split(b"\r\n")[0])
    if names["warc-type"] == "revisit":
        return _page_id(names["warc-record-id"]), length, told, "revisit", _page_id(names["warc-refers-to"]), None
    if len(payload) != length or hashlib.sha256(payload).hexdigest() != told:
        raise ValueError(f"record {names['warc-record-id']} is damaged")
    return _page_id(names["warc-record-id"]), length, told, "response", None, payload


_PAGE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def read_archives(archives: DataFrame) -> DataFrame:
    """The archived pages, read record by record through the indexes: ``page_id``,
    ``payload_bytes`` and ``payload_digest`` (SHA-256) of the full payload, ``record_type``
    (response or revisit), ``refers_to`` (of revisits) and ``payload`` (null in revisits).
    Payloads are checked against their digests."""
    columns = [field.split()[0] for field in _PAGE_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                with open(file, "rb") as archive, open(file + INDEX_SUFFIX) as index:
                    rows, size = [], 0
                    for line in index:
                        offset, length = line.split("\t")[:2]
                        rows.append(_page(*read_member(archive, int(offset), int(length))))
                        size += rows[-1][1]
                        if size > _PIECE * 8:
                            yield _frame(rows, columns)
                            rows, size = [], 0
                    if rows:
                        yield _frame(rows, columns)

    return with_workers_ready(_one_task_each(archives)).mapInPandas(run, _PAGE_SCHEMA)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark, data_dir: str) -> DataFrame:
    """All pages written to archives, normalised and read back."""
    folder = _local(new_output_dir(spark, "warc"))
    archives = write_archives(read_table(spark, data_dir, "pages"), f"{folder}/whole")
    return read_archives(normalise_archives(archives, f"{folder}/records")).drop("payload")
