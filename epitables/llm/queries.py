"""Ready-made corpus jobs: each runs one operator over a whole table of `data_dir`
with its production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitables.llm import (
    decontaminate,
    divergence,
    graph_index,
    main_text,
    minhash,
    mixing,
    paragraphs,
    personal_data,
    sharding,
    simhash,
    toxicity,
    url_filter,
    vector_codes,
)
from epitables.llm.frames import kept, with_values

# Labels of documents with this remainder of crc32(doc_id as text) modulo 3 stay unused
# in training, for measuring the classifier.
HELD_OUT = 1
TOXIC_FROM = 0.7
N_SHARDS = 16
# Shorter repeats are common phrases and license lines, not copied passages.
PASSAGE_WORDS = 50

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items found."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies that a mix of all sources by weights 5, 2, 1 takes of every document."""
    return mixing.mix(table(spark, data_dir, "documents"), mixing.WEIGHTS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier trained on part of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3) == HELD_OUT
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; all shards hold the sources in proportion."""
    text = F.coalesce("text", F.lit(""))
    keep = [F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    dealt = sharding.interleave(table(spark, data_dir, "documents"), N_SHARDS, keep)
    return dealt.select("kept.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the smallest
    doc_id of each group is kept."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = minhash.near_duplicates(docs, minhash.Settings(shingle_words=3, percent=85))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return graph_index.search(graph_index.build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0), 20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers and revealing terms in every document, counted and as text spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    base, terms = personal_data.listed(F.col("found")), personal_data.listed(F.col("terms"), F.lit("term"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    spans = F.array_join(F.array_remove(F.array(base, terms), ""), ",")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that other documents repeat, exactly or nearly, by
    paragraph."""
    return paragraphs.repeated_paragraphs(table(spark, data_dir, "documents"), paragraphs.Settings(passage_words=PASSAGE_WORDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those within three bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), F.col("component").alias("component_id"))


def vector_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-part code of every vector, its error and that of all vectors with its label, and
    a digest of the codebooks."""
    vectors = vector_codes.whole_vectors(table(spark, data_dir, "embeddings"))
    books = vector_codes.fit(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = kept(vectors.select("vec_id", "label", vector_codes.encoded(F.col("embedding"), books).alias("c")).select("vec_id", "label", "c.*"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n_rows"))
    return with_values(coded, by_label, "label").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each language's sources differ from each other, and the words
    that set each source apart from its language."""
    return divergence.audit(table(spark, data_dir, "documents"))
