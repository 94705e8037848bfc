"""How quality filters interact: what each one removes, in every order in which they could run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sectorlens.llm.batches import by_size, quoted, texts_of
from sectorlens.sources.shipping import ship_package

# In the order of the bits of a mask: few words, few different words, many capitals, marks, an earlier copy.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DIFFERENT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the characters
MARKS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_COPY = 1 << FILTERS.index("E")


def own_mask(text: bytes) -> int:
    """Bits of the filters A to D that a UTF-8 text fails."""
    words = text.split()
    length = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DIFFERENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * length) << 2 | (len(text.translate(None, MARKS)) < len(text)) << 3)


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(part, mask, good, toxic, n): how many documents of a part fail just the filters in ``mask``.

    A document fails E if a smaller id has the same text anywhere in the table.  Each text
    is read once and travels on as a digest of 128 bits.  Rows with one digest are counted
    by part, mask and labels before they meet, so a text with any number of copies is a few
    rows; its smallest id alone passes E.  Null counts as an empty text or part; a null id is
    larger than all others; rows that repeat the smallest id all pass E.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            texts = texts_of(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([xxh3_128_digest(t) for t in texts], pa.binary()),
                 pa.array([own_mask(t) for t in texts], pa.int32())], names=["id", "part", "digest", "mask"])

    last = F.lit(np.iinfo(np.int64).max)
    judged = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.coalesce(F.col(quoted(part)), F.lit("")).alias("part"),
                         F.col(quoted(text)).cast("binary").alias("text")) \
        .mapInArrow(run, "id long, part string, digest binary, mask int")
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    alike = ["digest", "part", "mask", "good", "toxic"]
    counted = judged.join(marked, F.col("id") == F.col("labelled"), "left") \
        .select("digest", "part", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")), F.coalesce("id", last).alias("id")) \
        .groupBy(*alike, "id").agg(F.count("*").alias("n")) \
        .groupBy(*alike).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"))
    each = counted.withColumn("least", F.min("first").over(Window.partitionBy("digest")))
    passing = F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)
    return each.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask").alias("mask"), passing.alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(_COPY)).alias("mask"), (F.col("n") - passing).alias("n"))))) \
        .groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def removal_steps(n_filters: int = len(FILTERS)) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All orders of the filters, and the step at which each order removes each mask.

    A min-plus product: filter f costs a mask nothing if the mask has it and endlessly much
    if not, plus f's position in the order (the order's inverse permutation); the least sum
    over the filters is the step, from 0, and infinite for a text that none removes.
    """
    orders = list(permutations(range(n_filters)))
    positions = np.argsort(np.array(orders), axis=1)
    has = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    costs = np.where(has, 0.0, np.inf)
    return orders, (costs[:, None, :] + positions[None, :, :]).min(axis=2)


def order_report(counts: pd.DataFrame) -> pd.DataFrame:
    """One row for each order and step from the counts of one part by mask and labels."""
    n_filters = len(FILTERS)
    orders, steps = removal_steps(n_filters)
    n_orders, sizes = len(orders), np.zeros((3, 1 << n_filters), np.int64)
    for row, rows in enumerate((counts, counts[counts["good"]], counts[counts["toxic"]])):
        np.add.at(sizes[row], rows["mask"].to_numpy(), rows["n"].to_numpy())
    # Scatter every mask's documents to the step that removes them; the last column holds those that stay.
    at = np.where(np.isinf(steps), n_filters, steps).astype(np.int64)
    removed = np.zeros((3, n_orders, n_filters + 1), np.int64)
    for row in range(3):
        np.add.at(removed[row], (np.arange(n_orders)[None, :], at), sizes[row][:, None])
    has = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    failing = sizes[0] @ has
    alone = sizes[0][1 << np.arange(n_filters)]
    of_step = np.array(orders)
    by_filter = np.zeros(n_filters, np.int64)
    np.add.at(by_filter, of_step, removed[0, :, :n_filters])
    gone = removed[0, :, :n_filters]
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n_filters),
        "step": np.tile(np.arange(1, n_filters + 1, dtype=np.int32), n_orders),
        "kept": (sizes[0].sum() - gone.cumsum(axis=1)).ravel(), "removed": gone.ravel(),
        "redundant": (failing[of_step] - gone).ravel(), "unique_fails": alone[of_step].ravel(),
        "good_lost": removed[1, :, :n_filters].ravel(), "toxic_lost": removed[2, :, :n_filters].ravel(),
        "shapley": by_filter[of_step].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Removals by every filter in every order, for each part of the documents.

    One row per part, order and step: ``kept`` documents after the step, ``removed`` by it,
    ``redundant`` ones that fail its filter but were removed before, ``unique_fails`` that
    fail no other filter, ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, its filter's removals summed over all orders.  The documents are only
    counted; orders work on the counts, of which a part has 128 at most.  An empty table
    gives no rows; documents without labels are neither good nor toxic.
    """
    def report(counts: pd.DataFrame) -> pd.DataFrame:
        found = order_report(counts)
        found.insert(0, "part", counts["part"].iloc[0])
        return found

    return failure_counts(docs, labels, id_col, text, part).groupBy("part").applyInPandas(
        report, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")
