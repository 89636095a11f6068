"""Web pages in WARC archives: writing with revisits and segments, reading with reassembly.

Long records are written in segments that may lie anywhere in the archives. Reading groups
the continuations by the record they continue, puts them in order, checks the total length,
and undoes the chunked transfer coding of the HTTP responses.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SEGMENT_BYTES = 1 << 16
RECORDS_PER_FILE = 1024
CHUNK_BYTES = 1 << 13
BATCH_BYTES = 1 << 22
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, warc_type string, page_id string, target string, refers_to string, segment int, "
          "origin string, total_length long, block binary")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP/1.1 chunked transfer coding."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is broken."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2
        if size == 0:
            return b"".join(out)
        if body[at + size: at + size + 2] != b"\r\n":
            return None
        out.append(body[at: at + size])
        at += size + 2
    return None


def http_payload(block: bytes) -> bytes | None:
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    coded = any(line.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for line in head.split(b"\r\n"))
    return unchunked(body) if coded else body


def record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One WARC record without the blank lines that end it."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page_id: object, url: str | None, html: str | None, record_id: str, refers_to: str | None, sha1: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, which needs no html, or a response in as many segments as it needs."""
    common = [("WARC-Record-ID", f"<{record_id}>"), ("WARC-Target-URI", url), ("Page-ID", page_id),
              ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to:
        yield record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)],
                     HEAD + b"\r\n")
        return
    block = HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked((html or "").encode())
    segments = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record([("WARC-Type", "response"), *common, *([("WARC-Segment-Number", 1)] if len(segments) > 1 else [])], segments[0])
    for n, part in enumerate(segments[1:], 2):
        yield record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{n}>"), ("WARC-Segment-Number", n),
                      ("WARC-Segment-Origin-ID", f"<{record_id}>"),
                      *([("WARC-Segment-Total-Length", len(block))] if n == len(segments) else [])], part)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write (page_id, url, html) as WARC files below ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the smallest page_id is written in
    full, the others as revisits of it. A NULL html is an empty payload. Repeated rows get records
    of their own. Spark's text writer ends each record and commits the files, so a lost task leaves nothing behind.
    """
    own = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
           .withColumn("short", F.octet_length("html") < min_revisit_bytes))
    record_id = F.concat(F.lit("urn:page:"), F.sha1(F.to_json(F.struct("page_id", "url", "digest", "copy"))))
    smallest = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")).alias("s")

    def responses(*values: Column) -> DataFrame:
        return (own.where("not short").groupBy("digest").agg(smallest, *values)
                .withColumns({"page_id": F.col("s.page_id"), "url": F.col("s.url"), "copy": F.lit(1)}).withColumn("record_id", record_id))

    # Each payload is shuffled once; revisits are found and written without theirs.
    full = responses(F.any_value("html").alias("html")).withColumn("refers_to", F.lit(None).cast("string"))
    rows = (own.withColumn("html", F.when(F.col("short"), F.col("html"))).groupBy(*own.columns).agg(F.count("*").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).withColumn("record_id", record_id))
    first = responses().select(F.col("digest").alias("_digest"), F.col("record_id").alias("refers_to"))
    others = (rows.join(first, (F.col("digest") == F.col("_digest")) & ~F.col("short"), "left")
              .where("refers_to is null or refers_to <> record_id"))
    columns = [F.col("page_id").cast("string").alias("page_id"), "url", "html", "record_id", "refers_to", "digest"]
    linked = full.select(*columns).unionByName(others.select(*columns))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[bytes] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(k) for k in range(6))):
                for r in page_records(*(x.as_py() for x in row), segment_bytes):
                    out.append(r)
                    size += len(r)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                        out, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    (linked.mapInArrow(written, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parsed_records(content: bytes) -> Iterator[tuple]:
    """The records of an archive file, plain or with one gzip member per record, by their stated lengths."""
    if content[:2] == b"\x1f\x8b":
        parts = []
        while content:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        fields = {}
        for line in content[at:end].split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode()] = value.strip().decode(errors="replace")
        size = int(fields["content-length"])
        number = lambda name: int(fields[name]) if name in fields else None
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("page-id"), fields.get("warc-target-uri"),
               fields.get("warc-refers-to"), number("warc-segment-number"), fields.get("warc-segment-origin-id"),
               number("warc-segment-total-length"), content[end + 4: end + 4 + size])
        at = end + 4 + size


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives below ``folder``, segments still apart. A file is read by one task."""
    schema = pa.schema([("record_id", pa.string()), ("warc_type", pa.string()), ("page_id", pa.string()), ("target", pa.string()),
                        ("refers_to", pa.string()), ("segment", pa.int32()), ("origin", pa.string()),
                        ("total_length", pa.int64()), ("block", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for r in parsed_records(content.as_py()):
                    rows.append(r)
                    size += len(r[-1])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Whole records: continuations joined to the record they continue.

    ``block`` is NULL if a segment is missing, repeated, or the total length differs from the stated one.
    Only segmented records are shuffled.
    """
    part = F.struct(F.col("segment").alias("n"), F.col("block").alias("b"))
    one = lambda c: F.max(F.when(F.col("warc_type") != "continuation", F.col(c))).alias(c)
    grouped = (records.where("segment is not null")
               .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
               .agg(one("warc_type"), one("page_id"), one("target"), one("refers_to"),
                    F.max("total_length").alias("total"), F.sort_array(F.collect_list(part)).alias("parts")))
    block = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["b"]))
    gapless = F.transform("parts", lambda x: x["n"]) == F.sequence(F.lit(1), F.size("parts"))
    columns = ["record_id", "warc_type", "page_id", "target", "refers_to"]
    return (records.where("segment is null").select(*columns, "block")
            .unionByName(grouped.withColumn("block", block)
                         .select(*columns, F.when(gapless & (F.octet_length("block") == F.col("total")), F.col("block")).alias("block"))))


def payload_digests(block: Column) -> Column:
    """Bytes and SHA-1 of the decoded HTTP payload; NULL for a broken record."""
    kind = pa.struct([("bytes", pa.int64()), ("digest", pa.string())])

    @F.arrow_udf("bytes long, digest string")
    def measured(blocks: pa.Array) -> pa.Array:
        out = []
        for b in blocks:
            payload = http_payload(b.as_py()) if b.is_valid else None
            out.append(None if payload is None else {"bytes": len(payload), "digest": base32_sha1(payload)})
        return pa.array(out, kind)

    return measured(block)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of every page, read back and decoded.

    Returns page_id (string), payload_bytes, payload_digest, record_type and refers_to (the page_id of the response).
    A revisit has the size and digest of the response it refers to.
    """
    whole = reassembled(read_records(spark, folder)).where("warc_type in ('response', 'revisit')")
    full = (whole.where("warc_type = 'response'").withColumn("p", payload_digests(F.col("block")))
            .select("record_id", "page_id", F.col("p.bytes").alias("payload_bytes"), F.col("p.digest").alias("payload_digest")))
    revisits = whole.where("warc_type = 'revisit'").select("page_id", F.col("refers_to").alias("_to"))
    return (full.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
                        F.lit(None).cast("string").alias("refers_to"))
            .unionByName(revisits.join(full.withColumnRenamed("page_id", "refers_to"), F.col("_to") == F.col("record_id"), "left")
                         .select("page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")))
