"""Near-duplicate texts by SimHash fingerprints and their segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.batches import by_size, numbered, texts_of
from sectorlens.llm.components import connected_components
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize

SEED = 42
# Shingles whose hashes are held at once, whatever the length of the text.
CHUNK = 1 << 16
# A fingerprint is cut into 32 segments of two bits; a grid cell with more
# fingerprints than this is searched through one-bit neighbours, not in pairs.
CROWDED = 32
_LOW_BITS = 0x5555555555555555
_SIGN = 1 << 63


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, each weighed by how often it occurs.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1:]
    starts = np.concatenate([[0], ends[:len(stops) - 1] + 1])
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), stops[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str, shingle: int, name: str) -> DataFrame:
    """``docs`` with a column ``name`` holding the fingerprint as a signed 64-bit number."""
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != text]
    at = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            marks = [fingerprint(t, shingle) for t in texts_of(batch.column(at))]
            marks = np.array(marks, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(marks)], names=[*columns, name])

    source = docs.select(*columns, F.col(text).cast("binary").alias("text to hash"))
    return source.mapInArrow(run, docs.select(*columns, F.lit(0).cast("long").alias(name)).schema)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask & _SIGN else mask


def _bit_counts(mark: str) -> F.Column:
    """Each segment's bit count written in unary, so that the number of bits in which two
    of these differ is the Manhattan distance between the segment counts."""
    x, low, high = F.col(mark), F.lit(_LOW_BITS), F.lit(_signed(_LOW_BITS << 1))
    either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(low)
    return either.bitwiseOR(x.bitwiseAND(F.shiftleft(x, 1)).bitwiseAND(high))


def _grid(max_bits: int) -> list[int]:
    """Masks of the coordinates that a grid keeps.

    The 32 segments form ``max_bits + 3`` blocks.  Two fingerprints within ``max_bits``
    differ in the counts of as many blocks at most, so one of the grids that leave out
    that many blocks puts them in the same cell.
    """
    blocks = np.array_split(np.arange(32), max_bits + 3)
    keep = [sum(0b11 << (2 * int(s)) for s in block) for block in blocks]
    return [_signed(sum(keep[i] for i in chosen)) for chosen in combinations(range(len(keep)), 3)]


def fingerprint_links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) between fingerprints at most ``max_bits`` bits apart; ``marks`` holds distinct ones in ``mark``.

    Every linked pair is connected by the links returned, though those of a crowded
    cell run through its smallest members instead of naming each pair.  Fingerprints
    are placed in grids over their segment bit counts; those that share a cell are
    compared by the Manhattan distance between the counts, which never exceeds the
    number of differing bits, and then by those bits.  In crowded cells, where pairs
    would grow with the square of a group of near copies, each fingerprint names all
    values reached by flipping up to half of ``max_bits`` bits; two fingerprints are
    close enough exactly if they name a value in common.
    """
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(_grid(max_bits))])
    placed = marks.withColumn("counts", _bit_counts("mark")).select("mark", "counts", F.explode(grids).alias("at")) \
        .select("mark", "counts", "at.grid", "at.cell")
    shared = placed.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialize(placed.join(shared, ["grid", "cell"]), "simhash_cells")

    few = placed.where(F.col("n") <= CROWDED)
    left = few.select("grid", "cell", F.col("mark").alias("a"), F.col("counts").alias("ca"))
    right = few.select("grid", "cell", F.col("mark").alias("b"), F.col("counts").alias("cb"))
    pairs = left.join(right, ["grid", "cell"]).where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")

    crowd = placed.where(F.col("n") > CROWDED).select("mark").distinct()
    return pairs.unionByName(_links_by_neighbours(crowd, max_bits)).distinct()


def _links_by_neighbours(marks: DataFrame, max_bits: int) -> DataFrame:
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [0] + [_signed(sum(1 << i for i in bits)) for k in range(1, max_bits // 2 + 1)
                   for bits in combinations(range(64), k)]
    flips = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    named = marks.select("mark", flips.alias("flip")).select("mark", F.col("mark").bitwiseXOR(F.col("flip")).alias("near"))
    least = named.groupBy("near").agg(F.min("mark").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(least, "near").where("mark != b").select(F.col("mark").alias("a"), "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """(id, mark, component_id) per row of ``docs``.

    ``mark`` is the fingerprint and ``component_id`` the smallest id reachable over links
    between fingerprints at most ``max_bits`` bits apart, the row itself included; rows
    with equal fingerprints are always linked.  Null and empty texts have fingerprint 0
    and are linked like any other.  Rows with a null id get the smallest id of their
    group, or null if it has none; repeated rows stay.  An empty table gives no rows.
    """
    marked = materialize(with_fingerprints(docs.select(id_col, text), text, shingle, "mark"), "simhash")
    placed = _placed(marked, max_bits)
    least = marked.groupBy("mark").agg(F.min(id_col).alias("first_id")).join(placed, "mark") \
        .groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(placed.join(least, "component").select("mark", "component_id"), "simhash_groups")
    return marked.join(named, "mark").select(id_col, "mark", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """One row of each group of near copies with all its columns: that with the smallest id, a null id last.

    Among rows that share the smallest id, the first in the table's files is kept.  Null
    and empty texts are copies of each other; an empty table gives an empty one.  Columns
    may have any names.
    """
    columns = docs.columns
    plain, own_id, own_text = numbered(docs), f"c{columns.index(id_col)}", f"c{columns.index(text)}"
    marked = materialize(with_fingerprints(plain.withColumn("simhash text", F.col(own_text)), "simhash text", shingle, "simhash mark")
                         .withColumn("simhash row", F.monotonically_increasing_id()), "simhash")
    rows = marked.select(F.col("simhash mark").alias("mark"), F.struct(
        F.col(own_id).isNull().alias("last"), F.col(own_id).alias("id"), F.col("simhash row").alias("row")).alias("at"))
    first = rows.groupBy("mark").agg(F.min("at").alias("at")).join(_placed(rows, max_bits), "mark") \
        .groupBy("component").agg(F.min("at").alias("at")).select(F.col("at.row").alias("simhash row"))
    # The rows kept grow with the table, so they are never broadcast.
    kept = materialize(first, "simhash_kept").hint("merge")
    return marked.join(kept, "simhash row", "left_semi").select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)])


def _placed(marked: DataFrame, max_bits: int) -> DataFrame:
    """(mark, component) of every distinct fingerprint."""
    marks = materialize(marked.select("mark").distinct(), "simhash_marks")
    groups = connected_components(fingerprint_links(marks, max_bits))
    return materialize(marks.join(groups, F.col("mark") == F.col("node"), "left")
                       .select("mark", F.coalesce("component", "mark").alias("component")), "simhash_components")
