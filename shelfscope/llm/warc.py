"""Web archives: writing pages as WARC files and making those files seekable.

Crawlers often compress a whole archive as one gzip stream, of which nothing can
be read without inflating everything before it. The normaliser inflates such a
stream once, record by record, writes each record as a gzip member of its own and
lists the members' offsets in an index file beside the archive.

Archives are read and written with Arrow's file systems, so their folder may lie
on any shared storage that those reach. A task writes under a name of its own, and
only the names that finished tasks return count, so repeated tasks do no harm.

Defined cases: a null html is an empty payload, and a null url an empty one. Rows
that repeat a page id with the same html are the same page. A page with a null id
can't be referred to; it is a response only if no other page has its payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import scratch_path, short_batches, stored
from shelfscope.sources.tables import read_any

ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)



def record(page: str, url: str, payload: bytes, size: int, digest: str, refers_to: str, date: str) -> bytes:
    """One response, or a revisit that holds the response's header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{ID}{page}>"), ("WARC-Date", date),
              ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{ID}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, block and whole bytes of each record of an inflated stream."""
    while first := stream.readline():
        head = [first]
        while (line := stream.readline()) not in (b"\r\n", b""):
            head.append(line)
        fields = {k.lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in head[1:])}
        block = stream.read(int(fields["content-length"]))
        yield fields, block, b"".join(head) + b"\r\n" + block + stream.read(4)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives of one gzip stream each; rows (path).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is written in full and the others refer to it.
    """
    short_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    given = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = given.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = (F.col("size") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()
    typed = (given.join(firsts, "digest").withColumn("size", F.octet_length("payload"))
             .withColumn("refers_to", F.when(revisit, F.col("first")))
             .select(F.col("page_id").cast("string"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                     "size", "digest", F.coalesce(F.col("refers_to").cast("string"), F.lit("")).alias("refers_to")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, name = _opened(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(name, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", mtime=0) as packed:
            while batch is not None:
                for row in batch.itertuples(index=False):
                    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                    packed.write(record(row.page_id or "", row.url, row.payload or b"", row.size, digest, row.refers_to, date))
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path]})

    return stored(typed.mapInPandas(write, "path string"), "archives")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive (path) with a gzip member per record and an index beside it; rows (path, records)."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            target = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz"
            system, name = _opened(path)
            new, at, n = _opened(target)[1], 0, 0
            with (system.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
                  system.open_output_stream(new, compression=None) as out, system.open_output_stream(f"{new}.index", compression=None) as index):
                for fields, _, whole in read_records(stream):
                    member = gzip.compress(whole, mtime=0)
                    out.write(member)
                    index.write(json.dumps({"id": fields["warc-record-id"], "offset": at, "length": len(member)}).encode() + b"\n")
                    at, n = at + len(member), n + 1
            yield pd.DataFrame({"path": [target], "records": [n]})

    spread = archives.repartition(max(1, archives.count()))
    return stored(spread.mapInPandas(rewrite, "path string, records long"), "members")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives (path), found through the index.

    Rows (record_id, record_type, payload_bytes, payload_digest, refers_to,
    payload); a revisit has no payload. A response whose payload does not have
    its digest is an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, name = _opened(path)
            rows, size = [], 0
            with system.open_input_file(name) as members, system.open_input_stream(f"{name}.index", compression=None) as index:
                for line in index.read().splitlines():
                    entry = json.loads(line)
                    members.seek(entry["offset"])
                    whole = gzip.decompress(members.read(entry["length"]))
                    head, _, rest = whole.partition(b"\r\n\r\n")
                    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
                    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    full = fields["warc-type"] == "response"
                    if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: damaged record {entry['id']}")
                    length = int(http.decode().rpartition("Content-Length:")[2])
                    rows.append((entry["id"], fields["warc-type"], length, digest, fields.get("warc-refers-to"), payload if full else None))
                    size += len(payload)
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    columns = ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(
        read, "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and list what reading them back gives."""
    pages = read_any(spark, data_dir, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_archives(normalise_archives(write_archives(pages, scratch_path(spark, "warc"))))

    def page(column: str):
        found = F.regexp_extract(column, f"<{ID}(.*)>", 1)
        return F.when(found != "", found).cast(kind)

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
