"""Long strings that texts repeat, found with a sparse suffix array, and their removal.

Every string of ``least`` bytes has an anchor: the 64 bytes in it with the smallest hash.
Equal strings have equal anchors at the same place, so only suffixes that start at anchors,
about one for every 70 bytes, need to be compared.  An anchor stands for a stretch of
strings that all contain it; the bytes they cover are its context.

Anchors are first compared by hashes in Spark.  Where all anchors with the same bytes also
have the same context, or several do, whole contexts repeat and nothing more is needed.  Only
contexts that differ, at the edges of repeated passages, are compared byte by byte: sorted
as suffixes, with the common prefixes between neighbours as an interval tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.batches import by_size, texts_of
from sectorlens.llm.files import new_file, open_mapped
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize, new_run_dir

LEAST = 200
GRAM = 64
# Bytes of text in a file, unless one text is longer, and window starts looked at together.
BLOCK_BYTES, CHUNK = 8 << 20, 1 << 16
# Different contexts of one anchor that a task compares; more than these are compared by the hashes of their strings.
CROWDED = 4096
# Contexts for a task to compare.
GROUP = 4000
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> _U(32)
    x *= _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(29)
    return x


def _hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes and of the 128 bytes from each position on."""
    h, width, grams = _mixed((text.astype(_U) + _U(1)) * _U(0xD6E8FEB86659FD93)), 1, None
    while width < 128:
        h = _mixed(h[:-width] * _U(0xFF51AFD7ED558CCD) + h[width:])
        width *= 2
        grams = h if width == GRAM else grams
    return grams, h


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` keys from each position on."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def anchors(text: np.ndarray, ends: np.ndarray, least: int = LEAST) -> dict[str, np.ndarray]:
    """Anchors of all strings of ``least`` bytes in texts that lie one after another and end at ``ends``.

    ``start`` is the first string of each anchor's stretch, ``strings`` their number and
    ``lead`` the anchor's distance from the start; ``gram`` and ``context`` are hashes.
    """
    found = []
    for at in range(0, len(text) - least + 1, CHUNK):
        part = text[at:at + CHUNK + least - 1]
        grams, wide = _hashes(part)
        keys = (grams & _U(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=_U)
        anchor = (_smallest(keys, least - GRAM + 1) & _U(0xFFFFFFFF)).astype(np.int64)
        # A stretch also ends where a text does, and where the strings of a text do.
        new = np.ones(len(anchor), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        breaks = np.concatenate([ends, ends - least + 1]) - at
        new[breaks[(breaks > 0) & (breaks < len(new))]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor))
        inside = first + at + least <= ends[np.searchsorted(ends, first + at, "right")]
        first, last = first[inside], last[inside]
        stop = last - 1 + least
        steps = [first + (stop - 128 - first) * i // 3 for i in range(4)]
        context = np.zeros(len(first), _U)
        for place in steps:
            context = _mixed(context * _U(0xFF51AFD7ED558CCD) + wide[place])
        found.append({"start": first + at, "strings": last - first, "lead": anchor[first] - first,
                      "gram": grams[anchor[first]].view(np.int64), "context": (context + (stop - first).astype(_U)).view(np.int64)})
    return {k: np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64)
            for k in ("start", "strings", "lead", "gram", "context")}


def _laid_out(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts one after another, and where each ends."""
    parts = texts_of(texts)
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


_ANCHOR = "block long, row int, start int, strings int, lead int, gram long, context long"


def _write_blocks(docs: DataFrame, folder: str, least: int) -> DataFrame:
    """Keep the texts in ``folder``, where later steps reach them in place; returns their anchors.

    Each block also has a row without a gram, so that those without anchors aren't lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, table in enumerate(by_size(batches, 1, BLOCK_BYTES)):
            table = pa.Table.from_batches([table])
            block = (task << 24) + i
            with new_file(f"{folder}/{block}.parquet") as out:
                pq.write_table(table, out, compression="zstd", compression_level=1)
            text, ends = _laid_out(table.column(1))
            found = anchors(text, ends, least)
            row = np.searchsorted(ends, found["start"], "right")
            found["start"] = found["start"] - np.concatenate([[0], ends])[row]
            n = len(row)
            columns = [pa.array(np.full(n + 1, block)), pa.array(np.append(row, 0), pa.int32()),
                       *(pa.array(np.append(found[c], 0), pa.int32()) for c in ("start", "strings", "lead")),
                       *(pa.array(np.append(found[c], 0), mask=np.arange(n + 1) == n) for c in ("gram", "context"))]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _ANCHOR.split(", ")])

    return docs.mapInArrow(run, _ANCHOR)


def _by_block(rows: DataFrame, folder: str, columns: list[str], work, schema: str) -> DataFrame:
    """Apply ``work(table, texts)`` to the rows of each block beside the block's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting)
            with open_mapped(f"{folder}/{table.column('block')[0]}.parquet") as file:
                yield from work(table, pq.read_table(file)).to_batches()

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if waiting and waiting[-1].column("block")[0].as_py() != blocks[a]:
                    yield from done()
                    waiting = []
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield from done()

    dealt = rows.select("block", *columns).repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, schema)


# Comparing contexts ---------------------------------------------------------


def common_prefix(a: bytes, b: bytes) -> int:
    """Bytes that two strings have in common at their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # equal up to low, different within high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def prefix_intervals(strings: list[bytes], least: int = 1) -> Iterator[tuple[int, list[int]]]:
    """(length, members) of each node of the common-prefix interval tree with a length of ``least`` or more.

    ``members`` are all strings that begin with the node's prefix; no longer prefix is common
    to all of them.  Nodes are found by one scan over the sorted strings with a stack.
    """
    order = sorted(range(len(strings)), key=strings.__getitem__)
    open_nodes: list[tuple[int, int]] = []  # (length, first position), lengths ascending
    for i in range(1, len(order) + 1):
        length = common_prefix(strings[order[i - 1]], strings[order[i]]) if i < len(order) else 0
        first = i - 1
        while open_nodes and open_nodes[-1][0] > length:
            depth, first = open_nodes.pop()
            yield depth, order[first:i]
        if length >= least and (not open_nodes or open_nodes[-1][0] < length):
            open_nodes.append((length, first))


def maximal_repeats(contexts: list[tuple[bytes, int]], least: int = LEAST) -> Iterator[tuple[int, int, list[int]]]:
    """(before, after, members): strings around a common anchor that all members have and that can't be extended.

    A context is (text, place of the anchor in it).  The suffixes at the anchors give the
    nodes of contexts that agree to the right; within each, those that agree to the left are
    found in the same way, so that each node found has different bytes, or an end, on both sides.
    """
    right = [text[lead:] for text, lead in contexts]
    left = [text[:lead][::-1] for text, lead in contexts]
    for after, members in prefix_intervals(right):
        inner = [left[m] for m in members]
        need = least - after
        if need <= 0 and len(members) > 1:
            yield 0, after, members
        for before, chosen in prefix_intervals(inner, max(1, need)):
            yield before, after, [members[c] for c in chosen]


def _covered(contexts: list[tuple[bytes, int]], least: int) -> list[list[dict[str, int]]]:
    """For each context, the stretches of it that another one repeats."""
    spans: list[set[tuple[int, int]]] = [set() for _ in contexts]
    for before, after, members in maximal_repeats(contexts, least):
        for m in members:
            lead = contexts[m][1]
            spans[m].add((lead - before, lead + after))
    return [[{"low": a, "high": b} for a, b in sorted(s)] for s in spans]


_STRETCHES = "gram long, context long, stretches array<struct<low:int,high:int>>"


def _compare(texts: DataFrame, least: int) -> DataFrame:
    """Stretches of contexts that repeat in another context of the same anchor."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("gram")
        grams = rows.column("gram").to_numpy()
        contexts = list(zip(rows.column("text").to_pylist(), rows.column("lead").to_pylist(), strict=True))
        cuts = [0, *(np.flatnonzero(np.diff(grams)) + 1).tolist(), len(grams)]
        found = [s for a, b in zip(cuts, cuts[1:], strict=False) for s in _covered(contexts[a:b], least)]
        kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
        return pa.table({"gram": rows.column("gram"), "context": rows.column("context"), "stretches": pa.array(found, kind)})

    groups = max(1, texts.count() // GROUP)
    return texts.withColumn("group", F.pmod(F.xxhash64("gram"), F.lit(groups))).groupBy("group").applyInArrow(run, _STRETCHES)


def _compare_crowded(texts: DataFrame, least: int) -> DataFrame:
    """The same for anchors with very many contexts, by counting each string of ``least`` bytes."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("text") - least))
    strings = texts.select("gram", "context", "text", at.alias("low")) \
        .select("gram", "context", "low", F.md5(F.expr(f"substring(text, low + 1, {least})")).alias("string"))
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    span = F.struct(F.col("low").cast("int").alias("low"), (F.col("low") + least).cast("int").alias("high"))
    return strings.join(again, "string").groupBy("gram", "context").agg(F.collect_list(span).alias("stretches"))


def _context_texts(contexts: DataFrame, folder: str) -> DataFrame:
    def work(rows: pa.Table, texts: pa.Table) -> pa.Table:
        column = texts.column(1).combine_chunks() if texts.num_rows else texts.column(1)
        held: dict[int, bytes] = {}
        out = []
        for row, start, size in zip(*(rows.column(c).to_pylist() for c in ("row", "start", "size")), strict=True):
            if row not in held:
                held = {row: column[row].as_py()}
            out.append(held[row][start:start + size])
        return pa.table({"gram": rows.column("gram"), "context": rows.column("context"), "lead": rows.column("lead"),
                         "crowded": rows.column("crowded"), "text": pa.array(out, pa.binary())})

    return _by_block(contexts, folder, ["row", "start", "size", "lead", "gram", "context", "crowded"], work,
                     "gram long, context long, lead int, crowded boolean, text binary")


def repeated_stretches(found: DataFrame, folder: str, least: int) -> DataFrame:
    """(block, row, low, high): stretches of texts in which every string of ``least`` bytes occurs elsewhere too."""
    grams = materialize(found.where("gram is not null").groupBy("gram").agg(
        F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high")).where("n > 1")
        .select("gram", (F.col("low") != F.col("high")).alias("differ")), "repeat_grams")
    shared = materialize(found.join(grams, "gram").withColumn("size", F.col("strings") + least - 1), "repeat_anchors")
    whole = shared.where("not differ").select("block", "row", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high"))

    edges = shared.where("differ")
    contexts = materialize(edges.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("block", "row", "start", "size", "lead")).alias("at"))
        .select("gram", "context", "n", "at.*"), "repeat_contexts")
    crowds = contexts.groupBy("gram").agg(F.count("*").alias("m")).where(F.col("m") > CROWDED).select("gram", F.lit(True).alias("crowded"))
    texts = materialize(_context_texts(
        contexts.join(crowds, "gram", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))), folder), "repeat_texts")
    parts = _compare(texts.where("not crowded"), least).unionByName(_compare_crowded(texts.where("crowded"), least))
    # A context that occurs more than once repeats as a whole.
    again = F.array(F.struct(F.lit(0).alias("low"), F.col("size").alias("high")))
    stretches = materialize(contexts.select("gram", "context", "n", "size").join(parts, ["gram", "context"], "left")
                            .select("gram", "context", F.when(F.col("n") > 1, again).otherwise(F.col("stretches")).alias("stretches"))
                            .where(F.size("stretches") > 0), "repeat_stretches")
    partly = edges.join(stretches, ["gram", "context"]).select("block", "row", "start", F.explode("stretches").alias("s")) \
        .select("block", "row", (F.col("start") + F.col("s.low")).alias("low"), (F.col("start") + F.col("s.high")).alias("high"))
    return whole.unionByName(partly)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) for each row of ``docs``.

    Texts count as UTF-8 bytes.  Each byte covered by a string of ``least`` bytes that also
    starts anywhere else, in the same text or another, is removed; strings are judged on the
    texts as they come.  ``n_spans`` counts the longest stretches removed and the digest is that
    of the remaining bytes.  Null and empty texts have no bytes; repeated rows remove each
    other's text; null ids stay; an empty table gives no rows.

    The texts are written once, in blocks, to the shared folder.  What moves between tasks is
    anchors, contexts at the edges of repeated passages and the stretches to remove.
    """
    if least < 2 * GRAM:
        raise ValueError(f"least must be {2 * GRAM} or more")
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "repeat_blocks")
    rows = docs.select(F.col(id_col), F.col(text).cast("binary").alias("text"))
    found = materialize(_write_blocks(rows, folder, least), "anchors")

    def cut(spans: pa.Table, texts: pa.Table) -> pa.Table:
        text, ends = _laid_out(texts.column(1))
        begins = np.concatenate([[0], ends])[:-1]
        row, low, high = (spans.column(c).to_numpy() for c in ("row", "low", "high"))
        edges = np.zeros(len(text) + 1, np.int32)
        np.add.at(edges, begins[row] + low, 1)
        np.add.at(edges, begins[row] + high, -1)
        gone = np.cumsum(edges[:-1]) > 0
        fresh = gone.copy()
        fresh[1:] &= ~gone[:-1]
        out = []
        for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
            hidden = gone[a:b]
            # A stretch at the start of a text is its own, even if the text before ends in one.
            starts = int(fresh[a:b].sum()) + int(b > a and gone[a] and not fresh[a])
            out.append((b - a, int(hidden.sum()), starts, hashlib.sha256(text[a:b][~hidden]).hexdigest()))
        columns = zip(*out, strict=True)
        return pa.table([texts.column(0), *map(pa.array, columns)], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marks = found.where("gram is null").select("block", "row", F.lit(0).alias("low"), F.lit(0).alias("high"))
    spans = marks.unionByName(repeated_stretches(found, folder, least))
    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _by_block(spans, folder, ["row", "low", "high"], cut, schema)
