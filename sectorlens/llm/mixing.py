"""Mix sources to target weights by repeating and leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorlens.sources.store import materialize

WEIGHTS = (5, 2, 1)
# Words of the mix in percent of all words, and how often a source may be used at most.
TOTAL_PERCENT = 150
MOST_REPEATS = 2
SEED = 2024


def word_count(text: str) -> Column:
    """Words of a text column, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_percent: int = TOTAL_PERCENT,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``total_percent`` of all words by them.  No target exceeds ``most_repeats`` times the
    source's size; what is over goes to the other sources by weight.  That leaves one level
    per unit of weight: sources whose limit lies below it are full, the rest get level times
    weight.  If the first k sources in the order in which they fill up are full, the rest
    would get one level; that level rises with k up to the right k and falls after it.  All
    this happens in a table with one row for each source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))) \
        .withColumn("most", F.col("source_size") * most_repeats)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    upto = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * total_percent / 100 - F.coalesce(F.sum("most").over(upto), F.lit(0))) \
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    reached = F.max("level").over(everything)
    return ranked.withColumn("level", level).withColumn("reached", reached) \
        .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("reached") * F.col("weight")).alias("target"))


def copies(rate: Column, seed: int, *key: Column) -> Column:
    """floor(rate), and one more with the probability of the fraction, drawn from a hash of ``key``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED,
             **shares) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) for each row of ``docs``.

    Each document is taken ``copies`` times, ``taken`` words in all.  Null and empty texts
    have size 0 and count as documents without words; rows with a null source form a source
    of their own; repeated rows are drawn alike; an empty table gives no rows.  The same
    rows and seed always give the same plan, wherever the rows lie.

    Documents are drawn one by one, so a source misses its target by chance: with ``f`` the
    fraction of its rate, by ``sqrt(f * (1 - f) * sum(size ** 2))`` words in the usual case.
    That is up to 7% of the source's size for 50 documents of one length, more where few long
    documents hold most words, and vanishes as a source grows.
    """
    sizes = materialize(docs.select(F.col(id_col), F.col(source).alias("source"), word_count(text).alias("size")), "mix_sizes")
    targets = materialize(source_targets(sizes, **shares).withColumnRenamed("source", "name"), "mix_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("name")), "left") \
        .withColumn("copies", copies(rate, seed, F.col(id_col)))
    return planned.select(id_col, "source", "size", "source_size", "target", "copies",
                          (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                  seed: int = SEED, **shares) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as the plan takes it."""
    columns = docs.columns
    sizes = materialize(docs.select(F.col(source).alias("source"), word_count(text).alias("size")), "mix_sizes")
    targets = materialize(source_targets(sizes, **shares).select(
        F.col("source").alias("mixed source"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("mix rate")), "mix_targets")
    taken = docs.join(targets, F.col(source).eqNullSafe(F.col("mixed source")), "left") \
        .withColumn("mix copies", copies(F.col("mix rate"), seed, F.col(id_col))).where(F.col("mix copies") > 0)
    again = F.explode(F.sequence(F.lit(1), F.col("mix copies")))
    return taken.withColumn("mix copy", again).select(*[F.col(f"`{c}`") for c in columns])
