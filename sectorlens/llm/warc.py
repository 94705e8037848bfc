"""Web pages as WARC archives, and back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.files import new_file, open_mapped
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize, write_table

# Equal payloads of this size on are stored once.
REVISIT_BYTES = 1000
# A file is closed once it holds this many compressed bytes.
FILE_BYTES = 256 << 20
# Ids looked at to place the limits between shards, for each shard.
SAMPLED = 200
_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "name string, n_records long, n_bytes long, sha1 string"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def record(page: dict, date: str) -> bytes:
    """A response or revisit record of one page, with new headers; a revisit needs no payload."""
    digest, size = page["digest"], page["size"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": date, "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Page-ID": page["page_id"], "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(page["refers_to"], digest),
                   "WARC-Refers-To-Page-ID": page["refers_to"]}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def shared_payloads(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """(digest, first_id): payloads of ``least_bytes`` on that several pages have, and the largest of their ids."""
    return pages.where(F.octet_length("payload") >= least_bytes).groupBy(F.sha1("payload").alias("digest")) \
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")


def shard_limits(pages: DataFrame, shards: int) -> list[int]:
    """Page ids that cut the pages into ``shards`` ranges of about the same size, the same in every run.

    They are quantiles of a bounded choice of ids, made by hash.
    """
    every = max(1, pages.count() // (SAMPLED * shards))
    chosen = pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)) \
        .select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(4 * SAMPLED * shards)
    ids = sorted(r["page_id"] for r in chosen.collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = _DATE, shards: int | None = None, file_bytes: int = FILE_BYTES,
                   least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record for every row to gzip-compressed WARC files in ``folder``; returns the manifest of files.

    Records are sorted by id over all files, null ids first.  Ranges of ids form shards,
    each written by one task, which starts a new file whenever the last has reached
    ``file_bytes`` compressed.  The same pages and settings give the same files, byte for
    byte.  Files get their names when they are complete, and only those in the manifest count.
    Of pages with equal payloads, the one with the largest id keeps the payload and the others
    refer to it.  Null payloads count as empty; repeated rows each get a record, and where
    they share the largest id each of them keeps the payload.  An empty table gives no file.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    shared = materialize(shared_payloads(pages, least_bytes), "warc_payloads")
    limits = shard_limits(pages, shards)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: 0 if pd.isna(i) else bisect_right(limits, i)).astype("int32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for batch in batches for row in batch.to_pylist())
        page, files, part = next(pages, None), [], TaskContext.get().partitionId()
        while page:
            name, count, size, digest = f"pages-{part:06d}-{len(files):05d}.warc.gz", 0, 0, hashlib.sha1()
            with new_file(f"{folder}/{name}") as out:
                while page and size < file_bytes:
                    packed = gzip.compress(record(page, date), 6, mtime=0)
                    out.write(packed)
                    digest.update(packed)
                    count, size, page = count + 1, size + len(packed), next(pages, None)
            files.append({"name": name, "n_records": count, "n_bytes": size, "sha1": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(files, schema=pa.schema(
            [("name", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64()), ("sha1", pa.string())]))

    rows = pages.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left") \
        .withColumn("refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))) \
        .select("page_id", "url", "digest", F.octet_length("payload").alias("size"), "refers_to",
                F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), shard("page_id").alias("shard"))
    dealt = rows.repartitionById(shards, "shard").sortWithinPartitions("page_id", "url", "digest")
    return write_table(dealt.mapInArrow(run, _FILES), f"{folder}/manifest")


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a compressed archive, one at a time."""
    packed, record = b"", bytearray()
    unpack = zlib.decompressobj(31)
    while packed or (packed := file.read(1 << 20)):
        record += unpack.decompress(packed)
        packed = unpack.unused_data
        if unpack.eof:
            head, _, rest = bytes(record).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]
            record, unpack = bytearray(), zlib.decompressobj(31)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in the files of a manifest.

    Size and digest are those of the full payload: computed for responses, where a digest
    that differs from the header's is an error, and taken from the headers for revisits.
    """
    ship_package(manifest.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with open_mapped(f"{folder}/{name}") as file:
                yield pa.RecordBatch.from_pylist([_summary(*r) for r in read_records(file)], schema=pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())]))

    files = manifest.select("name")
    return files.repartition(max(1, files.count()), "name").mapInArrow(run, _RECORDS)


def _summary(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its size or digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("WARC-Page-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To-Page-ID")}
