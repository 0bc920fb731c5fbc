"""Web pages as WARC archives that many tasks write and read.

Every record is a gzip member of its own.  A reading task gets a range of bytes,
looks for the first bytes of a gzip member in it, and takes a place for a record
if what unpacks there begins with a WARC header.  From then on it goes from
member to member, and it owns the records that start inside its range, so any
archive can be cut anywhere.

A payload that occurs again is stored once: the other records are revisits that
refer to it.  An attempt of a task that failed may leave an archive behind;
``index.json`` lists those that count.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 64 << 20
# Texts shorter than this are not worth a reference.
SHARED_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_FEED = 16_384


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))
    return packer.compress(record) + packer.flush()


def _record(page: dict, date: str) -> bytes:
    """The record of a page; with ``original``, a revisit of that page's payload."""
    revisit = page["original"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(page['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
              ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if page["url"] is not None:
        # Line breaks would end the header field.
        uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"].decode(errors="replace"))
        fields.append(("WARC-Target-URI", uri))
    if revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{page['original']}>")]
    return _member(fields, block)


def write_archives(pages: DataFrame, folder: str, shared_bytes: int = SHARED_BYTES) -> None:
    """Write one record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``folder`` is new and reachable by every executor.  Null html is an empty
    payload, a null url leaves the record without one.  Among equal payloads of
    at least ``shared_bytes`` bytes that with the largest page_id is stored; the
    others refer to it, those without a page_id too.  Rows that share the
    largest page_id, or among which none has one, are all stored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select("page_id", F.col("url").cast("binary").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    originals = (rows.filter(F.length("payload") >= shared_bytes)
                 .groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
                 .filter("n > 1").select("digest", "largest"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest"))
    linked = (rows.join(originals, "digest", "left")
              .select("page_id", "url", "payload", "digest", original.alias("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, file, n_bytes, n_records = f"{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for page in batch.to_pylist():
                file = file or store.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page, date)
                file.write(record)
                n_bytes += len(record)
                n_records += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_bytes": [n_bytes], "n_records": [n_records]})

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    written = linked.mapInArrow(write, "file string, n_bytes long, n_records long").collect()  # a row per task
    with store.open_output_stream(f"{root}/index.json") as f:
        f.write(json.dumps([r.asDict() for r in written]).encode())


def _unpack(source: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and the member's size; None if there is none."""
    source.seek(at)
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        packed = source.read(_FEED)
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error:
            return None
        size += len(packed)
        start = parts[0] if len(parts[0]) >= 5 else b"".join(parts[:9])
        if not packed or not (start.startswith(b"WARC/") or b"WARC/".startswith(start)):
            return None
    return b"".join(parts), size - len(unpacker.unused_data)


def _next_magic(source: io.BufferedReader, at: int, end: int) -> int:
    """The first place from ``at`` on, before ``end``, where a gzip member may start; else ``end``."""
    while at < end:
        source.seek(at)
        seen = source.read(min(1 << 16, end - at) + len(MAGIC) - 1)
        found = seen.find(MAGIC)
        if found >= 0:
            return at + found
        at += 1 << 16
    return end


def records_between(source: io.BufferedReader, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(place, record) of every record whose gzip member starts from ``begin`` on and before ``end``.

    Damaged members are passed over.
    """
    at = _next_magic(source, begin, end)
    while at < end:
        found = _unpack(source, at)
        if found:
            yield at, found[0]
        at = _next_magic(source, at + (found[1] if found else 1), end)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _row(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = block[:int(fields.get("content-length", len(block)))]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    kind, size, digest = fields.get("warc-type"), len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":  # holds headers only: they tell of the payload
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if digest and len(digest) == 32:
            digest = base64.b32decode(digest).hex()
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload": payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives that ``index.json`` in ``folder`` lists.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are measured on what is
    stored; a revisit's are those of the payload that it refers to.
    ``with_payload`` adds the bytes, empty for revisits.  Only an archive inside a
    payload that gzip could not compress can be taken for records of its own.
    """
    schema = ("record_id string, record_type string, target_uri string, payload_bytes long, "
              "payload_digest string, refers_to string" + ", payload binary" * with_payload)
    arrow = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                       for n, t in (x.split() for x in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{root}/{part['file']}") as file:
                    rows, held = [], 0
                    for _, record in records_between(io.BufferedReader(file, 1 << 20), part["begin"], part["end"]):
                        rows.append(_row(record))
                        held += len(record) * with_payload + 500
                        if held > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    store, root = FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/index.json") as f:
        archives = json.loads(f.read())
    ranges = sum(-(-a["n_bytes"] // range_bytes) for a in archives)
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long")))
    return (spark.createDataFrame([(a["file"], a["n_bytes"]) for a in archives], "file string, n_bytes long")
            .select("file", "n_bytes", begins.alias("begin"))
            .select("file", "begin", F.least("n_bytes", F.col("begin") + range_bytes).alias("end"))
            .repartition(max(1, ranges)).mapInArrow(read, schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and tell what they hold."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)

    def page(column: str):
        return F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
