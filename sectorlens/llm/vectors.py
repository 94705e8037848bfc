"""Near-duplicate embeddings by counting collisions over many sorted projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlens.llm.components import connected_components
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize

SEED = 7
# Chance that a pair at the least cosine shares no region, and that it then misses the count.
MISSED_REGIONS, MISSED_COUNT = 1e-4, 1e-4
# Vectors wanted in a region, and the most that one task compares with as many others.
REGION, BLOCK = 128, 1024
# Projections counted, and half the width of a window in standard deviations of the gap between linked vectors.
PROJECTIONS, WINDOW = 32, 1.0


@cache
def directions(size: int) -> np.ndarray:
    """Random directions at right angles, the same in every task, as columns."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))[0][:, :PROJECTIONS]


def region_plan(n: int, cosine: float) -> tuple[int, int]:
    """(bits, tables): sides of random planes that name a region, and how many such namings are needed.

    Bits grow with the number of vectors, so that regions stay small; a linked pair lies in
    the same region of at least one table but for a chance of MISSED_REGIONS.
    """
    bits = max(0, math.ceil(math.log2(max(n, 1) / REGION)))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if same == 1 else math.ceil(math.log(MISSED_REGIONS) / math.log1p(-same))


@cache
def least_collisions(projections: int) -> int:
    """The count that a linked pair reaches but for a chance of MISSED_COUNT.

    The gap between two vectors at the least cosine, seen along a random direction, is
    normal, so each window catches it with the same chance and the count is binomial.
    """
    caught = math.erf(WINDOW / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * caught ** count * (1 - caught) ** (projections - count)
        if below > MISSED_COUNT:
            return count
    return projections


def collisions(queries: np.ndarray, points: np.ndarray, reach: float) -> np.ndarray:
    """For each query and point, the projections (columns) on which the point lies within ``reach`` of the query.

    Each projection of the points is sorted; a query's window is a stretch of that order.
    """
    counts = np.zeros((len(queries), len(points)), np.int16)
    rows = np.arange(len(queries))
    for j in range(points.shape[1]):
        order = np.argsort(points[:, j])
        line = points[order, j]
        edges = np.zeros((len(queries), len(points) + 1), np.int8)
        np.add.at(edges, (rows, np.searchsorted(line, queries[:, j] - reach, "left")), 1)
        np.add.at(edges, (rows, np.searchsorted(line, queries[:, j] + reach, "right")), -1)
        counts[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
    return counts


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that links between positions a and b lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links_in(left: dict, right: dict | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs between two blocks, or within one."""
    other = left if right is None else right
    size = left["v"].shape[1]
    lines = directions(size)
    # A pair at the least cosine is this far apart along each of the directions, on average.
    reach = WINDOW * math.sqrt(2 * (1 - cosine) / size)
    likely = collisions(left["v"] @ lines, other["v"] @ lines, reach) >= least_collisions(lines.shape[1])
    a, b = np.nonzero(np.triu(likely, 1) if right is None else likely)
    # A pair that shares several regions belongs to the first of their tables.
    first = np.argmax(left["codes"][a] == other["codes"][b], axis=1)
    a, b = (x[first == left["table"]] for x in (a, b))
    linked = np.einsum("ij,ij->i", left["v"][a], other["v"][b]) >= cosine
    return a[linked], b[linked]


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors are linked at ``cosine`` or more, in double precision.  ``n_links`` counts the
    rows linked to this one, ``component_id`` is the smallest id reachable and ``kept`` marks
    the row that has it.  Null and zero vectors, and those with null or non-finite components,
    link with nothing, nor do vectors of different lengths.  Repeated rows are linked; a null
    id is never the smallest.  An empty table gives no rows.

    Equal vectors are compared once, weighed by their number.  The others fall into small
    regions by the sides of random planes, in enough tables that linked pairs meet.  Within
    a region, windows around each vector on many sorted projections are counted for every
    pair, and only pairs that reach the count expected of linked ones are verified.  Tasks
    return link counts and one link per vector, never pairs.  A region with more than BLOCK
    vectors is cut into blocks, and pairs of blocks go to different tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col(vector)
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.when(usable, v).alias("v")), "vectors")
    classes = materialize(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                          .withColumn("node", F.monotonically_increasing_id()), "vector_classes")
    bits, tables = region_plan(classes.count(), cosine)
    regions = materialize(_regions(classes, bits, tables), "vector_regions")
    found = materialize(_search(regions, cosine), "vector_links")

    groups = connected_components(found.where("node != root"), "node", "root")
    placed = classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left") \
        .select("v", "first_id", F.coalesce("component", "node").alias("component"),
                (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(placed.join(least, "component").select("v", "n_links", "component_id"), "vector_groups")
    return rows.join(named, "v", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _regions(classes: DataFrame, bits: int, tables: int) -> DataFrame:
    """A row for each vector and table, with the regions that it is in by table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_codes(np.array(v, float), bits, tables) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))],
                                             names=["node", "n", "v", "codes"])

    schema = f"node long, n long, v {dict(classes.dtypes)['v']}, codes array<int>"
    coded = classes.select("node", "n", "v").mapInArrow(run, schema)
    return coded.select("*", F.size("v").alias("size"), F.posexplode("codes").alias("table", "code"))


@cache
def _planes(size: int, count: int) -> np.ndarray:
    return np.random.default_rng([SEED, size]).standard_normal((count, size))


def _codes(v: np.ndarray, bits: int, tables: int) -> np.ndarray:
    sides = _planes(len(v), tables * bits) @ v > 0
    return (sides.reshape(tables, bits) @ (1 << np.arange(bits))).astype(np.int32)


def _search(regions: DataFrame, cosine: float) -> DataFrame:
    """(node, root, links) for vectors with links in a region: one of the nodes reachable there, and the weight linked."""
    region = ["table", "code", "size"]
    crowded = regions.groupBy(region).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: F.struct(
        F.least(j, "block").alias("i"), F.greatest(j, "block").alias("j")))
    dealt = regions.join(crowded, region, "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks)) \
        .select("node", "n", "v", "codes", *region, "block", F.explode(pairs).alias("pair")) \
        .select("*", "pair.i", "pair.j").drop("pair")

    def search(rows: pa.Table) -> pa.Table:
        data = {c: rows.column(c).combine_chunks() for c in ("node", "n", "block", "table", "i", "j")}
        data = {c: x.to_numpy(zero_copy_only=False) for c, x in data.items()}
        for c in ("v", "codes"):
            flat = rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            data[c] = flat.reshape(rows.num_rows, -1)
        v = data["v"].astype(float)
        data["v"] = v / np.linalg.norm(v, axis=1, keepdims=True)
        i, j = int(data["i"][0]), int(data["j"][0])
        at = [np.flatnonzero(data["block"] == x) for x in ([i] if i == j else [i, j])]
        parts = [{"v": data["v"][x], "codes": data["codes"][x], "table": data["table"][0]} for x in at]
        a, b = _links_in(parts[0], parts[1] if i != j else None, cosine) if all(map(len, at)) else (at[0][:0],) * 2
        a, b = at[0][a], at[-1][b]
        links = np.zeros(rows.num_rows, np.int64)
        np.add.at(links, a, data["n"][b])
        np.add.at(links, b, data["n"][a])
        root, found = _roots(a, b, rows.num_rows), np.flatnonzero(links)
        return pa.table({"node": data["node"][found], "root": data["node"][root[found]], "links": links[found]})

    return dealt.groupBy(*region, "i", "j").applyInArrow(search, "node long, root long, links long")
