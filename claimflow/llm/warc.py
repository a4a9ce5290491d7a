"""Web archives: pages written as WARC records and read back whole.

Writing
    Each page becomes an HTTP response. Of equal payloads of at least ``MIN_REVISIT`` bytes the
    page with the largest id keeps the payload; the others are ``revisit`` records that refer to
    it. Long payloads are framed with chunked transfer encoding and cut into segments: a first
    ``response`` record and ``continuation`` records that name it as their origin.
Reading
    Records are cut from each file by their lengths. Segments are grouped by the origin's
    identifier, ordered by segment number and joined; the joined length must equal the total that
    the last segment states. Chunked framing is then decoded.

Files are gzip-compressed text files of Spark's writer, which stores the record bytes as they are
and ends each record with the two line breaks that the format asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import small_batches
from claimflow.session import scratch_path
from claimflow.sources.tables import read_table

MIN_REVISIT = 1000
SEGMENT_BYTES = 256 << 10
CHUNK_BYTES = 32 << 10
# A file holds at most this many records, so at most RECORDS * SEGMENT_BYTES before compression.
RECORDS_PER_FILE = 4096
CRLF = "\r\n"
DATE = "2024-01-01T00:00:00Z"


def _lines(*parts: tuple[str, Column] | str) -> Column:
    """Header lines; a line whose value is NULL is left out."""
    lines = [F.concat(F.lit(p[0] + ": "), p[1].cast("string")) if isinstance(p, tuple)
             else F.lit(p) for p in parts]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))


def _bytes(text: Column, start: Column | int, size: Column | int) -> Column:
    """A slice of the text's bytes, kept as a string that the writer stores unchanged."""
    start = F.lit(start) if isinstance(start, int) else start
    size = F.lit(size) if isinstance(size, int) else size
    return F.substring(text.cast("binary"), start, size).cast("string")


def _pieces(text: Column, size: int, length: Column) -> Column:
    """Start positions (from 1) of consecutive slices of ``size`` bytes; one at least."""
    return F.sequence(F.lit(1), F.greatest(length, F.lit(1)), F.lit(size))


def payload_owners(pages: DataFrame, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """``digest`` and ``owner`` (largest id) of the payloads that several pages share."""
    return (pages.where(F.col("size") >= min_revisit).groupBy("digest")
            .agg(F.max("id").alias("owner"), F.count("*").alias("n"))
            .where("n > 1 and owner is not null").drop("n"))


def write_warc(df: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", min_revisit: int = MIN_REVISIT,
               segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``df`` to compressed archives at ``path``.

    A NULL payload counts as empty and a NULL url as an empty one. Rows that repeat an id with
    the same payload are all responses when that id owns the payload. Rows without an id are
    responses. An empty table gives an archive without records. Other columns are not read.
    """
    pages = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                      F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    pages = pages.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"),
                         F.octet_length("html").alias("size"))
    rows = (pages.join(payload_owners(pages, min_revisit), "digest", "left")
            .withColumn("refers_to", F.expr("if(owner != id, owner, null)")))
    chunked = F.col("size") > CHUNK_BYTES
    framed = F.when(chunked, F.concat(F.array_join(F.transform(
        _pieces(F.col("html"), CHUNK_BYTES, F.col("size")),
        lambda at: F.concat(F.lower(F.hex(F.least(F.lit(CHUNK_BYTES), F.col("size") - at + 1))),
                            F.lit(CRLF), _bytes(F.col("html"), at, CHUNK_BYTES))), CRLF),
        F.lit(CRLF + "0" + CRLF + CRLF))).otherwise(F.col("html"))
    body = F.when(F.col("refers_to").isNull(), framed).otherwise(F.lit(""))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  ("Transfer-Encoding", F.when(chunked & F.col("refers_to").isNull(), "chunked")),
                  ("Content-Length", F.when(~chunked | F.col("refers_to").isNotNull(),
                                            F.col("size"))))
    blocks = rows.select("id", "url", "digest", "refers_to",
                         F.concat(http, body).alias("block"))
    blocks = blocks.select("*", F.octet_length("block").alias("total"),
                           F.monotonically_increasing_id().alias("row"))
    parts = blocks.select("*", F.posexplode(_pieces(F.col("block"), segment_bytes, F.col("total")))
                          .alias("part", "at"))
    part = F.when(F.col("total") > segment_bytes, _bytes(F.col("block"), F.col("at"), segment_bytes)
                  ).otherwise(F.col("block"))
    record = parts.select("*", part.alias("content"),
                          (F.col("total") > segment_bytes).alias("segmented"))
    first, last = F.col("part") == 0, F.col("at") + segment_bytes > F.col("total")
    page = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    # Segments name the row they come from, so that rows with equal ids stay apart.
    origin = F.concat(F.lit("<urn:row:"), F.col("row"), F.lit(">"))
    head = _lines(
        "WARC/1.1",
        ("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit")
         .otherwise("response")),
        ("WARC-Record-ID", F.when(first, page).otherwise(
            F.concat(F.lit("<urn:part:"), F.col("part"), F.lit(":"), F.col("row"), F.lit(">")))),
        ("WARC-Date", F.lit(DATE)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Refers-To", F.when(first & F.col("refers_to").isNotNull(), F.concat(
            F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))),
        ("WARC-Segment-Origin-ID", F.when(F.col("segmented"), origin)),
        ("WARC-Segment-Number", F.when(F.col("segmented"), F.col("part") + 1)),
        ("WARC-Segment-Total-Length", F.when(F.col("segmented") & last, F.col("total"))),
        ("Content-Type", F.when(first, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length("content")))
    (record.select(F.concat(head, "content").alias("value")).write
     .option("lineSep", CRLF + CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


RECORD = ("id string, type string, digest string, refers_to string, origin string, "
          "segment int, total bigint, block binary")


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, read piece by piece."""
    buffer, unread, gunzip = bytearray(), memoryview(content), zlib.decompressobj(31)

    def fill(size: int) -> bool:
        nonlocal unread, gunzip
        while len(buffer) < size and (len(unread) or gunzip.unconsumed_tail):
            if gunzip.eof:  # archives may hold a compressed member for each record
                unread = memoryview(gunzip.unused_data + bytes(unread))
                gunzip = zlib.decompressobj(31)
            if gunzip.unconsumed_tail:
                buffer.extend(gunzip.decompress(gunzip.unconsumed_tail, 1 << 20))
            else:
                buffer.extend(gunzip.decompress(unread[:1 << 16], 1 << 20))
                unread = unread[1 << 16:]
        return len(buffer) >= size

    while True:
        end = -1
        while end < 0:
            end = buffer.find(b"\r\n\r\n")
            if end < 0 and not fill(len(buffer) + 1):
                if buffer.strip():
                    raise ValueError("the archive ends within a record's header")
                return
        lines = buffer[:end].decode().split("\r\n")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        size = int(head["content-length"])
        if not fill(start + size + 4):
            raise ValueError("the archive ends within a record's block")
        yield head, bytes(buffer[start:start + size])
        del buffer[:start + size + 4]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (*[pa.string()] * 5, pa.int32(), pa.int64(), pa.binary())
    names = [f.split()[0] for f in RECORD.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), kinds, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], names=names)

    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for head, block in _records(content.as_py()):
                total = head.get("warc-segment-total-length")
                rows.append((head["warc-record-id"][10:-1], head["warc-type"],
                             head.get("warc-payload-digest", "")[5:] or None,
                             head["warc-refers-to"][10:-1] if "warc-refers-to" in head else None,
                             head.get("warc-segment-origin-id"),
                             int(head.get("warc-segment-number", 0)),
                             int(total) if total else None, block))
                held += len(block)
                if held > 8 << 20:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def _dechunk(body: bytes) -> bytes:
    """The payload behind chunked transfer framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def _http(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split HTTP messages into stated length and payload."""
    for batch in batches:
        sizes, payloads = [], []
        for block in batch.column(batch.num_columns - 1):
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            fields = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:])
            payloads.append(_dechunk(body) if fields.get(b"transfer-encoding") == b"chunked"
                            else body)
            sizes.append(int(fields.get(b"content-length", len(payloads[-1]))))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
            names=["id", "type", "digest", "refers_to", "size", "payload"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives at ``path``, with segments joined and framing decoded.

    Returns ``id`` (text), ``type`` (response or revisit), ``digest`` (SHA-1 that the record
    states), ``refers_to``, ``size`` (stated or decoded payload bytes) and ``payload``, which is
    empty for revisits. Segments that are missing or do not add up to the stated total fail the
    job.
    """
    small_batches(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select("content"))
    records = files.mapInArrow(_parse, RECORD)
    whole = records.where("origin is null").select("id", "type", "digest", "refers_to", "block")
    first = F.col("parts")[0]
    joined = (records.where("origin is not null")
              .groupBy("origin").agg(F.array_sort(F.collect_list(F.struct(
                  "segment", "id", "type", "digest", "refers_to", "total", "block"))).alias("parts"))
              .select(first["id"].alias("id"), first["type"].alias("type"),
                      first["digest"].alias("digest"), first["refers_to"].alias("refers_to"),
                      F.element_at("parts", -1)["total"].alias("total"),
                      F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "")
                      .cast("binary").alias("block"))
              .select("id", "type", "digest", "refers_to", F.when(
                  F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
                  F.raise_error(F.concat(F.lit("segments missing of page "), "id"))).alias("block")))
    return whole.unionByName(joined).mapInArrow(
        _http, "id string, type string, digest string, refers_to string, size bigint, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives under the checkpoint folder and read back.

    Size and digest of a response are those of the payload that was read.
    """
    path = scratch_path(spark, "warc")
    write_warc(read_table(spark, root, "pages"), path)
    stored = F.col("type") == "response"
    return read_warc(spark, path).select(
        F.col("id").cast("bigint").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("size")).cast("bigint")
        .alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"))
