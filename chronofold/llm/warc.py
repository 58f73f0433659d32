"""Web archives: write captures as WARC records, and put transactions together again.

A capture is stored as a request, a response or revisit, and a metadata record. Request and
metadata name the response in ``WARC-Concurrent-To``; reading joins the three by that
identifier into one nested row. A payload seen before is stored once: later records of the
same payload are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofold.llm import files
from chronofold.llm.text import join_bounded

#: Shorter payloads are stored each time.
LEAST_SHARED_BYTES = 1000
#: Payloads with copies up to which their digests are broadcast (under 100 MB).
MOST_BROADCAST = 1_000_000
#: An archive is closed and the next one begun beyond this size.
ARCHIVE_BYTES = 1 << 28

RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
           "warc_date string, payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def _member(kind: str, record_id: str, uri: str, date: str, content_type: str, block: bytes, *more: str) -> bytes:
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
                        f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", *more,
                        f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write_captures(captures: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``captures`` (``capture_id`` long, ``url``, ``body`` string) and return the archives' paths.

    Of captures with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the
    greatest ``capture_id`` holds the payload; where rows repeat both, one of them does. Null
    bodies are empty payloads, null urls empty addresses; captures without an id are written
    too, and hold a shared payload only if no other capture does. Each task writes archives
    of its own rows; only payloads of repeated rows are shuffled, or all where there are very
    many different repeated ones.
    """
    own = captures.select("capture_id", "url", F.encode(F.coalesce("body", F.lit("")), "UTF-8").alias("payload"))
    own = own.withColumn("digest", F.sha1("payload")).withColumn("key", F.coalesce(F.col("capture_id").cast("string"), F.lit("none")))
    counts = own.groupBy("digest", "key").agg(F.max("capture_id").alias("id"), F.count("*").alias("n"),
                                              F.max(F.octet_length("payload")).alias("bytes")).checkpoint()
    shared = counts.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.coalesce(F.max("id").cast("string"), F.lit("none")).alias("holder"), F.sum("n").alias("n")).where("n > 1").drop("n").checkpoint()
    again = counts.where("n > 1").select("digest", "key", F.lit(True).alias("again")).checkpoint()
    own = own.withColumn("copy", F.lit(0))
    if not again.isEmpty():
        marked = join_bounded(own, again, ["digest", "key"], "left", MOST_BROADCAST)
        number = F.row_number().over(Window.partitionBy("digest", "key").orderBy("url")) - 1
        own = marked.where("again is null").unionByName(marked.where("again").withColumn("copy", number)).drop("again")
    own = join_bounded(own, shared, ["digest"], "left", MOST_BROADCAST)
    own = own.withColumn("holder", F.when((F.col("holder") != F.col("key")) | (F.col("copy") > 0), F.col("holder")))
    own = own.withColumn("size", F.octet_length("payload").cast("long")).withColumn(
        "payload", F.when(F.col("holder").isNull(), F.col("payload")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        written = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                written += out.write(b"".join(_capture(row, date)))
                if written > ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path]})
                    out, written = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return own.select("key", "copy", "url", "payload", "digest", "size", "holder").mapInArrow(write, "path string").checkpoint()


def _capture(row: dict, date: str) -> Iterator[bytes]:
    uri, key = " ".join((row["url"] or "").split()), row["key"]
    capture = f"urn:capture:{key}:{row['digest']}:{row['copy']}"
    parts = urlsplit(uri) if uri.startswith(("http://", "https://")) and "[" not in uri else None
    response, digest = f"{capture}:response", f"WARC-Payload-Digest: sha1:{row['digest']}"
    together = f"WARC-Concurrent-To: <{response}>"
    asked = f"GET {(parts.path or '/') + ('?' + parts.query if parts.query else '') if parts else '/'} HTTP/1.1\r\n" \
            f"Host: {parts.netloc if parts else ''}\r\n\r\n"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    http = "application/http; msgtype="
    yield _member("request", f"{capture}:request", uri, date, http + "request",
                  asked.encode("utf-8", "surrogatepass"), together)
    if row["holder"] is None:
        yield _member("response", response, uri, date, http + "response", answer + row["payload"], digest)
    else:
        yield _member("revisit", response, uri, date, http + "response", answer, digest,
                      f"WARC-Refers-To: <urn:capture:{row['holder']}:{row['digest']}:0:response>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    yield _member("metadata", f"{capture}:metadata", uri, date, "application/warc-fields",
                  f"capture-id: {key}\r\n".encode(), together)


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "surrogateescape").split("\r\n")
    return {k.strip().lower(): v.strip() for k, found, v in (x.partition(":") for x in lines) if found}


def _records(stream) -> Iterator[dict]:
    """The records of one archive, read one at a time."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                continue
            lines = []
            while (line := data.readline()) not in (b"\r\n", b"\n", b""):
                lines.append(line)
            head = _fields(b"".join(lines))
            block = data.read(int(head.get("content-length", 0)))
            kind, payload, fields = head.get("warc-type"), None, {}
            if kind == "metadata":
                fields = _fields(block)
            elif kind in ("request", "response", "revisit"):
                top, _, payload = block.partition(b"\r\n\r\n")
                fields = _fields(top)
            digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
            if kind == "response":
                digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
            elif kind == "revisit":
                payload, size = None, int(fields.get("content-length", 0))
            bare = {k: head[k].strip("<>") for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to") if k in head}
            yield {"record_id": bare.get("warc-record-id"), "record_type": kind, "concurrent_to": bare.get("warc-concurrent-to"),
                   "refers_to": bare.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
                   "warc_date": head.get("warc-date"), "payload_digest": digest, "payload_bytes": size,
                   "fields": list(fields.items()), "payload": payload}


def read_records(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``paths`` (``path``), a row each. Archives are streamed, so
    a task holds one batch of records. Response payloads are hashed anew, never taken on trust."""
    schema = pa.schema([(k, pa.string()) for k in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri",
                                                  "warc_date", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with files.open_stream(path) as stream:
                    for record in _records(stream):
                        if not payloads:
                            record["payload"] = None
                        rows.append(record)
                        held += len(record["payload"] or b"") + 1000
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.select("path").mapInArrow(read, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_key`` and the structs ``response`` (also for revisits), ``request`` and ``metadata``.

    Request and metadata records meet the response that they name as concurrent. A missing
    request or metadata record leaves a null; of repeated ones, the one with the smallest record
    identifier is taken. Records that belong to no response are left out.
    """
    kind = F.col("record_type")
    whole = F.struct("record_id", *[c for c in records.columns if c not in ("record_id", "fields")], "fields")
    own = F.when(kind.isin("response", "revisit"), F.col("record_id")).otherwise(F.col("concurrent_to"))

    def of(*kinds: str):
        return F.min_by(F.when(kind.isin(*kinds), whole), F.when(kind.isin(*kinds), F.col("record_id")))

    return records.withColumn("capture_key", own).where("capture_key is not null").groupBy("capture_key").agg(
        of("response", "revisit").alias("response"), of("request").alias("request"),
        of("metadata").alias("metadata")).where("response is not null")


def captured_pages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and list them from the archives.

    Every row comes back, also rows that repeat and rows without a page_id.
    """
    paths = write_captures(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("body")), folder, date)
    found = assemble_transactions(read_records(paths, payloads=False))
    answer = F.col("response")
    return found.select(
        F.col("metadata.fields")["capture-id"].try_cast("long").alias("page_id"), answer["payload_bytes"].alias("payload_bytes"),
        answer["payload_digest"].alias("payload_digest"), answer["record_type"].alias("record_type"),
        F.regexp_extract(answer["refers_to"], r"^urn:capture:(-?\d+):", 1).try_cast("long").alias("refers_to"),
        answer["target_uri"].alias("url"))
