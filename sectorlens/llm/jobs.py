"""The operators applied to the stored tables.

Each job takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``pages.parquet``, and reads its table whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.llm import (
    bpe,
    chat,
    filter_audit,
    licences,
    mixing,
    quality,
    ranked_search,
    repeats,
    secret_scan,
    simhash,
    token_files,
    vectors,
    warc,
)
from sectorlens.sources.store import materialize, new_run_dir

TOKENIZER = "word_bpe_49k.json"
# Keeps white space and case, as chat texts need.
CHAT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link count, group and verdict of every embedding at a cosine of 0.95."""
    return vectors.embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known secrets per document, a digest of their places, and all spans found."""
    return secret_summary(secret_scan.secret_spans(documents(spark, data_dir), ["doc_id"]))


def secret_summary(found: DataFrame) -> DataFrame:
    """Spans per kind, a digest of the known ones' places, and all spans as text, from rows of (doc_id, spans)."""
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, (s["kind"] + 1).cast("int")), s["start"], s["end"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secret_scan.KINDS[kind]}")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(3))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and report what the files hold."""
    folder = new_run_dir(spark, "token_files")
    return token_files.read_token_files(token_files.write_token_files(documents(spark, data_dir), folder, tokenizer_path()))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report what the archives hold."""
    folder = new_run_dir(spark, "archives")
    return warc.read_archives(warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document and whether it passes the quality rules."""
    return quality.quality_report(documents(spark, data_dir))


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode_texts(docs, tokenizer_path(), digests=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_plan(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are known licences, and licences that documents name on lines of their own."""
    return licences.scan_licences(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in a 200-byte string found elsewhere, and a digest of the rest."""
    return repeats.remove_repeats(documents(spark, data_dir))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document in its group."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations as token ids, write them, and report what the written ids and loss spans hold."""
    tokenizer = tokenizer_path(CHAT_TOKENIZER)
    return chat.read_conversations(materialize(chat.format_conversations(conversations, tokenizer), "chats"), tokenizer)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item in their terms."""
    return ranked_search.rank_documents(spark.read.parquet(f"{data_dir}/benchmark.parquet"), documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
