"""Write pages as deduplicated web archives and read them back.

Payload digests are shuffled without their payloads. Of equal payloads the page with the
largest id is written as a response; the others become revisit records that refer to it and
carry headers only. Every record is a gzip member of its own, as archive readers expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import new_work_dir
from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
COMPRESSION = 4
MANIFEST = "file string, n_records bigint"
RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
          "refers_to bigint")


def resolve_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add refers_to: the page that holds a page's payload, null where it is the page itself.

    Payloads shorter than ``min_payload_bytes`` are never shared.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.unhex(F.sha1("html")))
    # Only digests that occur more than once are joined, so unique payloads find no partner.
    shared = (hashed.where(F.octet_length("html") >= min_payload_bytes).select("digest", "page_id")
              .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Counted before it is broadcast; while it is small, pages stay where they are.
    shared = broadcast_if_small(materialize(shared, "shared-payloads"))
    return hashed.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))).drop("holder")


def _record(page_id: int | None, url: str | None, html: str, digest: bytes, refers_to: int | None, at: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {at}",
               "Content-Type: application/http; msgtype=response",
               f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        sink, count = None, 0
        for batch in batches:
            sink = sink or store.open_output_stream(f"{root}/{name}", compression=None)
            batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"})
            for page_id, url, html, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                record = _record(None if pd.isna(page_id) else page_id, url, html, digest,
                                 None if pd.isna(refers_to) else refers_to, at)
                sink.write(gzip.compress(record, COMPRESSION, mtime=0))
                count += 1
        if sink is not None:
            sink.close()
            yield pd.DataFrame({"file": [name], "n_records": [count]})
    return write


def write_archives(pages: DataFrame, min_payload_bytes: int = 0, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write one record per page; return the folder and its manifest (file, n_records).

    Only files named in the manifest count, so files of lost or repeated tasks are never read.
    A null page is an empty payload. Repeated rows of one page are written alike. An empty
    table gives a manifest without rows.
    """
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "archives")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/files", recursive=True)
    resolved = resolve_revisits(pages, min_payload_bytes)
    resolved.mapInPandas(_writer(f"{folder}/files"), MANIFEST).write.parquet(f"{folder}/manifest")
    return folder, spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next empty line; the first line is kept under an empty name."""
    lines = iter(lambda: source.readline().decode().rstrip("\r\n"), "")
    fields = {"": next(lines, "")}
    fields.update(line.split(": ", 1) for line in lines)
    return fields


def read_records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of an unpacked archive: its headers, the response's headers, the payload."""
    while (record := _headers(source))[""]:
        block = io.BytesIO(source.read(int(record["Content-Length"])))
        source.read(4)
        yield record, _headers(block), block.read()


def _page(address: str | None) -> int | None:
    number = (address or "").removeprefix(f"<{PAGE}").removesuffix(">")
    return int(number) if number else None


def _payload_facts(record: dict[str, str], http: dict[str, str], payload: bytes) -> tuple[int, str]:
    """Length and digest of the full payload. Of responses they are computed, and must equal the headers."""
    stated = int(http["Content-Length"]), record["WARC-Payload-Digest"].removeprefix("sha1:")
    if record["WARC-Type"] != "response":
        return stated
    found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if found != stated:
        raise ValueError(f"damaged payload in {record['WARC-Record-ID']}: headers state {stated}, read {found}")
    return found


def _reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (f for batch in batches for f in batch["file"]):
            with store.open_input_stream(f"{root}/{file}", compression=None) as packed, gzip.open(packed) as source:
                rows = [(_page(r["WARC-Record-ID"]), r.get("WARC-Target-URI"), *_payload_facts(r, http, payload),
                         r["WARC-Type"], _page(r.get("WARC-Refers-To")))
                        for r, http, payload in read_records(source)]
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
    return read


def read_archives(folder: str, manifest: DataFrame) -> DataFrame:
    """Per record of the files, one file a task: page_id, url, payload_bytes and payload_digest
    (of the full payload), record_type, and refers_to for revisits. A damaged payload is an error."""
    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(_reader(f"{folder}/files"), RECORD)
