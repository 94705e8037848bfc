"""Flat binary files of token ids, as training jobs map them into memory.

A data set is a folder of parts.  Each part has three files: ``.bin`` with the ids as
little-endian unsigned integers (16 bits wide if the vocabulary fits, else 32), ``.idx``
with 64-bit offsets, in ids from the start of the part, of every document and of the end,
and ``.doc`` with the 64-bit document ids.  A manifest table lists the parts in order with
the number of ids before each, so that a document's position in the whole data set is its
part's base plus its offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.llm.batches import by_size, texts_of
from sectorlens.llm.bpe import encoder
from sectorlens.llm.files import new_file, open_mapped
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import write_table

# Stands for a null document id, which no document may bear.
NO_ID = np.iinfo(np.int64).min
_PART = "part long, path string, width int, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending order of ``id_col``; returns the manifest.

    ``end_id`` follows every document.  Null ids come first; a null or empty text has only
    the end id; repeated rows are written as often as they occur.  An empty table gives an
    empty manifest.  Documents are sorted over all tasks, each task writes its own part, and
    the parts' bases are prefix sums over the manifest, one row for each part.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}"
        counts, ids, end = [], [], np.array([end_id], tokens.width)
        with new_file(f"{path}.bin") as out:
            for batch in by_size(batches, 1):
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
                found = tokens.encode(texts_of(batch.column(1)))
                counts.append(np.array([len(x) + 1 for x in found], np.int64))
                out.write(np.concatenate([y for x in found for y in (x, end)]).tobytes())
        counts = np.concatenate([np.zeros(1, np.int64), *counts])
        if len(counts) > 1:
            with new_file(f"{path}.idx") as out:
                out.write(np.cumsum(counts).astype("<u8").tobytes())
            with new_file(f"{path}.doc") as out:
                out.write(np.concatenate(ids).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "part": part, "path": path, "width": tokens.width.itemsize, "n_docs": len(counts) - 1,
                "n_ids": int(counts.sum())}], schema=pa.schema([
                    ("part", pa.int64()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()),
                    ("n_ids", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    parts = write_table(rows.orderBy("id").mapInArrow(run, _PART), f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return write_table(parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the mapped files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id,
    and the checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(manifest.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            with open_mapped(f"{part['path']}.idx") as f:
                offsets = np.frombuffer(f.read(), "<u8").astype(np.int64)
            with open_mapped(f"{part['path']}.doc") as f:
                docs = np.frombuffer(f.read(), "<i8")
            width = part["width"]
            with open_mapped(f"{part['path']}.bin") as f:
                sums = [zlib.crc32(np.frombuffer(f.read_at(int(b - a) * width, int(a) * width), f"<u{width}").astype("<u4"))
                        for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, mask=docs == NO_ID), pa.array(offsets[:-1] + part["base"]), pa.array(np.diff(offsets)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    return manifest.repartition(tasks, "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
