"""The highest-scoring documents for each of many texts, over an index split by terms."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.llm.batches import by_size, quoted, texts_of
from sectorlens.sources.shipping import ship_package
from sectorlens.sources.store import materialize, new_run_dir, write_table

TOP = 10
# Each document lies in one of many blocks of about this size; a task holds one number per document of a block.
BLOCK_DOCS = 8192
# A term belongs to the first owner whose share of all documents it does not exceed.
OWNERS = (0.002, 0.03, 1.0)
# No single term adds more than its weight times this.
MOST = 1_000_000
# Bits of the map that tells terms of the searched texts from most others, whatever their number.
MAP_BITS = 23

# Stands for a null document id, which comes after all others.
_NO_ID = np.iinfo(np.int64).max

# ASCII letters in lower case, digits and all other characters but ASCII marks, controls and spaces make up terms.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_FOLDED).split()


def text_terms(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms, counts) per row of (id, text): the number of its terms, each different one, and how often it occurs.

    With the map ``known``, most terms that are not in it are left out of the lists.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            sizes, terms, counts, ends = [], [], [], [0]
            for text in texts_of(batch.column(1)):
                found = terms_of(text)
                sizes.append(len(found))
                different = Counter(found)
                names = [*different] if known is None else _in_map([*different], known)
                terms += names
                counts += map(different.__getitem__, names)
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.binary()).cast(pa.string())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], names=["id", "n", "terms", "counts"])

    return texts.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"id {dict(texts.dtypes)['id']}, n long, terms array<string>, counts array<long>")


def _in_map(terms: list[bytes], known: np.ndarray) -> list[bytes]:
    places = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) & (1 << MAP_BITS) - 1
    return [terms[i] for i in np.flatnonzero(known[places >> 3] >> (places & 7) & 1).tolist()]


def term_map(terms: DataFrame) -> np.ndarray:
    """One bit for each hash of a term, 1 MB in all for any number of terms."""
    place = F.crc32(F.col("term").cast("binary")).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = terms.select(F.floor(place / 8).alias("byte"), F.call_function("shiftleft", F.lit(1), (place % 8).cast("int")).alias("bit")) \
        .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << MAP_BITS - 3, np.uint8)
    out[bits["byte"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint8)
    return out


def _weighted(items: DataFrame, documents: DataFrame, found: DataFrame, owners: tuple[float, ...]) -> tuple[DataFrame, int, int]:
    """Terms of the items that documents hold, with ``number``, ``weight`` and ``owner``; the counts N and L."""
    size = documents.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = int(size["docs"]), int(size["terms"])
    holding = found.groupBy("term").agg(F.count("*").alias("df"))
    owner = F.coalesce(*[F.when(F.col("df") <= share * n_docs, i) for i, share in enumerate(owners[:-1])], F.lit(len(owners) - 1))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    used = items.select("term").distinct().join(holding, "term")
    return materialize(used.select("term", F.monotonically_increasing_id().alias("number"), weight.alias("weight"), owner.alias("owner")),
                       "search_terms"), n_docs, n_terms


def rank_documents(items: DataFrame, docs: DataFrame, item_id: str = "item_id", doc_id: str = "doc_id", text: str = "text",
                   top: int = TOP, block_docs: int = BLOCK_DOCS, owners: tuple[float, ...] = OWNERS) -> DataFrame:
    """(item id, rank, doc id, score): the ``top`` documents for each item, fewer if fewer share a term with it.

    The score sums, over an item's terms with repeats, the term's weight (the rarer the
    term, the higher) times a share that grows with its count in the document and falls with
    the document's length; all in whole numbers.  Equal scores rank by document id.

    Every term has an owner, by how many documents hold it, and an owner keeps the places of
    its terms.  A bundle is an item with its terms and the scores so far of the documents of
    one block.  Bundles pass from owner to owner, the one with the rarest terms first; each
    adds what its terms contribute.  Documents that can't reach the top any more, whatever
    the owners ahead add, are dropped on the way: as many in their own block are ahead for
    good.  So the frequent terms, held by most documents, never leave the last task.

    Null and empty texts have no terms.  Items that share an id are searched as one text;
    documents that share an id are ranked one by one.  A null document id comes after all
    others, a null item id is an item.  An empty table on either side gives no rows.
    """
    item_type = items.select(quoted(item_id)).schema[0].dataType
    queries = text_terms(items.select(F.col(quoted(item_id)).cast("string").alias("id"), F.col(quoted(text)).alias("text")))
    wanted = materialize(queries.select(F.col("id").alias("item"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                         .groupBy("item", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")), "search_items")
    own = docs.select(F.coalesce(F.col(quoted(doc_id)).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(quoted(text)).alias("text"))
    documents = materialize(text_terms(own, term_map(wanted)).withColumn("row", F.monotonically_increasing_id()), "search_documents")
    held = documents.select("id", "row", "n", F.explode(F.arrays_zip("terms", "counts")).alias("t")) \
        .select("id", "row", "n", F.col("t.terms").alias("term"), F.col("t.counts").alias("tf"))
    terms, n_docs, n_terms = _weighted(wanted, documents, held, owners)

    blocks = max(1, -(-n_docs // block_docs))
    # Long documents weigh less: 100 stands for one of average length.
    length = F.expr(f"25L + (75L * n * {n_docs}L) div {max(n_terms, 1)}L")
    share = F.expr("(1000000000L * tf) div (1000L * tf + 8L * length)")
    index = write_table(
        held.withColumn("length", length).join(terms, "term")
        .select("owner", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), "number", "id", "row",
                (F.col("weight") * share).alias("adds")), new_run_dir(docs.sparkSession, "search_index"), ["owner"])

    # What each owner has to do for an item; every block gets a bundle of every item.
    tasks = wanted.join(terms, "term").select("item", "number", "times", "owner", (F.col("weight") * F.col("times") * MOST).alias("most"))
    bundles = tasks.groupBy("item").agg(F.collect_list(F.struct("owner", "number", "times", "most")).alias("terms")) \
        .select("item", *[F.col(f"terms.{c}").alias(c) for c in ("owner", "number", "times", "most")],
                F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                *[F.array().cast("array<long>").alias(c) for c in ("rows", "ids", "scores")])
    schema = bundles.schema
    for owner in range(len(owners)):
        bundles = bundles.groupBy("block").cogroup(index.where(F.col("owner") == owner).groupBy("block")) \
            .applyInPandas(_adding(owner, top, owner == len(owners) - 1), schema)
    best = bundles.select("item", F.explode(F.arrays_zip("ids", "scores", "rows")).alias("d")).select("item", "d.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select(F.col("item").cast(item_type).alias(item_id), "rank", F.nullif("ids", F.lit(_NO_ID)).alias(doc_id),
                F.col("scores").alias("score"))


def _adding(owner: int, top: int, last: bool):
    """The step in which ``owner`` adds its terms' contributions to the bundles of one block."""

    def add(bundles: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if bundles.empty:
            return bundles
        index = index.sort_values("number", kind="stable")
        numbers, adds = index["number"].to_numpy(), index["adds"].to_numpy()
        carried = np.concatenate([np.asarray(r, np.int64) for r in bundles["rows"]])
        rows, places = np.unique(np.concatenate([carried, index["row"].to_numpy()]), return_inverse=True)
        ids = np.full(len(rows), _NO_ID)
        ids[places[:len(carried)]] = np.concatenate([np.asarray(r, np.int64) for r in bundles["ids"]])
        ids[places[len(carried):]] = index["id"].to_numpy()
        old, new = places[:len(carried)], places[len(carried):]
        out = {c: [] for c in ("rows", "ids", "scores")}
        at = 0
        for item in bundles.itertuples(index=False):
            scores = np.zeros(len(rows), np.int64)
            n = len(item.rows)
            scores[old[at:at + n]] = item.scores
            at += n
            owners, terms, times = np.asarray(item.owner), np.asarray(item.number), np.asarray(item.times)
            mine = owners == owner
            starts, ends = np.searchsorted(numbers, terms[mine], "left"), np.searchsorted(numbers, terms[mine], "right")
            for a, b, count in zip(starts.tolist(), ends.tolist(), times[mine].tolist(), strict=True):
                scores[new[a:b]] += count * adds[a:b]  # a term lists each document once
            kept = np.flatnonzero(scores)
            if len(kept) > top:
                ahead = np.partition(scores[kept], -top)[-top]
                to_come = 0 if last else int(np.asarray(item.most)[owners > owner].sum())
                kept = kept[scores[kept] + to_come >= ahead]
            if last and len(kept) > top:
                kept = kept[np.lexsort((rows[kept], ids[kept], -scores[kept]))[:top]]
            out["rows"].append(rows[kept])
            out["ids"].append(ids[kept])
            out["scores"].append(scores[kept])
        return bundles.assign(**out)

    return add
