"""Write pages as WARC archives and read archives back, damaged ones too.

Archives are written by Spark's text writer: a record is one string and the
record separator of the format is the line separator. The reader checks
every record (version line, length, separator, digest). After a failed
check it searches for the next version line or gzip member, goes on from
there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.frames import store

ARCHIVE_BYTES = 16 << 20
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_RECORD = (
    "archive string, start long, end long, gap string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_NAMES = [x.split()[0] for x in _RECORD.split(", ")]


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in base 32: each ten hex digits are eight base-32 digits."""
    digest = F.sha1(text.cast("binary"))
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)))
    return F.translate(F.upper(digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    least_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page, in archives of about ``archive_bytes``.

    Every task writes the pages that it reads, so no payload is shuffled
    unless the list of revisits is too long to be broadcast.
    Of pages with equal payloads of at least ``least_revisit_bytes`` the one
    with the largest id is a response and the others are revisits of it,
    without a payload. A null payload is empty. A page without an id is
    always a response; a missing address leaves its header out.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.coalesce(F.col(payload_column), F.lit("")).alias("payload")
    )
    size = F.octet_length("payload").cast("long")
    keys = store(rows.select("id", F.sha2("payload", 256).alias("same"), size.alias("bytes")), "payload-keys")
    total = keys.agg(F.sum("bytes"), F.count("*")).first()
    per_archive = max(1, archive_bytes * total[1] // ((total[0] or 0) + 500 * total[1] or 1))
    last = store(
        keys.where(F.col("bytes") >= least_revisit_bytes).groupBy("same").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "payload-originals",
    )
    revisits = store(keys.join(last, "same").where("id < original").select("id", "same", "original").distinct(), "payload-revisits")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    urn = lambda x: F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">"))
    again = F.col("original").isNotNull()
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", size.cast("string")),
        F.lit("\r\n"), F.when(again, F.lit("")).otherwise(F.col("payload")),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", urn(F.col("id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        header("WARC-Refers-To", F.when(again, urn(F.col("original")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"),
    )
    (
        rows.withColumn("same", F.sha2("payload", 256)).join(revisits, ["id", "same"], "left")
        .withColumn("block", block).select(record.alias("record"))
        .write.option("maxRecordsPerFile", per_archive).option("lineSep", "\r\n\r\n").text(path)
    )


def _parse(data: bytes, at: int) -> tuple[dict[str, str], int, int]:
    """Headers, block start and block end of the record at ``at``; ValueError says what is wrong."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    begin = data.find(b"\r\n\r\n", at)
    if begin < 0:
        raise ValueError("no end of headers")
    fields = {}
    for line in data[at:begin].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("broken header")
        fields[name.strip().decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    begin += 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("no separator where the record should end")
    return fields, begin, end


def _row(fields: dict[str, str], block: bytes) -> dict:
    payload, size = block, len(block)
    if block.startswith(b"HTTP/"):
        head, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
        size = int(told[1]) if told and fields.get("warc-type") == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "")
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields.get("warc-type") != "revisit" and digest.startswith("sha1:") and digest[5:] != own:
        raise ValueError("payload differs from its digest")
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": digest.removeprefix("sha1:") or own, "payload_bytes": size, "payload": payload,
    }


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends."""
    unzip, parts, upto = zlib.decompressobj(31), [], at
    while not unzip.eof:
        if upto >= len(data):
            raise ValueError("cut gzip member")
        try:
            parts.append(unzip.decompress(data[upto : upto + 65536]))
        except zlib.error as error:
            raise ValueError("broken gzip member") from error
        upto += 65536
    return b"".join(parts), min(upto, len(data)) - len(unzip.unused_data)


def read_records(data: bytes) -> Iterator[dict]:
    """All sound records of an archive and, between them, the gaps: rows with ``gap``, the reason.

    ``start`` and ``end`` are places in ``data``. Records and gaps of one
    gzip member, which may hold many, all have the place of that member.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                member, end = _member(data, at)
                rows = read_records(member)
            else:
                fields, begin, stop = _parse(data, at)
                end = stop + 4
                rows = [_row(fields, data[begin:stop])]
        except ValueError as error:
            if lost is None:
                lost, reason = at, str(error)
            version, member_at = _VERSION.search(data, at + 1), data.find(_MEMBER, at + 1)
            at = min([x for x in (version.start() if version else -1, member_at) if x >= 0], default=len(data))
            continue
        if lost is not None:
            yield {"start": lost, "end": at, "gap": reason}
            lost = None
        for row in rows:
            yield {**row, "start": at, "end": end}
        at = end
    if lost is not None:
        yield {"start": lost, "end": len(data), "gap": reason}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every quarantined gap of the archives under ``path``.

    Records have a null ``gap``; gaps have the reason there, the byte range
    ``start`` to ``end`` and nothing else. Plain and gzipped archives are
    read, with one or many records per gzip member. An empty file has no
    rows. Each archive is held in memory while it is read.
    """

    def work(batches):
        for batch in batches:
            for i in range(len(batch)):
                name, rows, size = batch.column("path")[i].as_py(), [], 0
                for row in read_records(batch.column("content")[i].as_py()):
                    rows.append({"archive": name, **row})
                    size += len(row.get("payload", b"")) + 200
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(work, _RECORD)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"start": pa.int64(), "end": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in _NAMES], _NAMES)
