"""The corpus operators applied to a folder of tables, with production parameters.

Each job takes (spark, tables_dir) and returns one row for each document, page,
vector or piece. Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.llm import (balanced_shards, contamination, language_id, lexical_search, packing, page_text, prefix_counts, simhash_links, token_files, toxicity,
                             vector_links)
from statharmony.llm.batches import table, tokenizer_file, written
from statharmony.operators.joins import bounded_broadcast
from statharmony.session import run_folder

TOKEN_LIMIT = 4096
SEQUENCE_LENGTH = 1024
SHARDS = 16
TOXIC_FROM = 0.3
#: Labels that may be sent to every task; more meet the texts in a shuffle.
MAX_LABELS = 1_000_000
SHINGLE_WORDS, MAX_BITS = 3, 2
PHRASE_WORDS = 10
MIN_COSINE = 0.93
BEST_DOCUMENTS = 10


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and how much of it fits the limit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = prefix_counts.add_prefix_counts(docs, tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fitting_chars")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.add_main_text(table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies that it belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = written(simhash_links.add_fingerprint(docs, SHINGLE_WORDS).select("doc_id", "simhash"), "fingerprints")
    groups = simhash_links.near_copies(marked, MAX_BITS)
    return marked.join(groups, "simhash").select("doc_id", simhash_links.as_hex(F.col("simhash")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of a document in training sequences."""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_LENGTH)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the written token files hold of every document."""
    folder = run_folder(spark, "token-ids")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), 1)
    return token_files.add_checksum(token_files.read_token_files(spark, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, shards having near-equal bytes."""
    placed = balanced_shards.add_shards(table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """Every fourth document is kept from training, by a hash of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return (toxicity.add_scores(docs, toxicity_model(docs, tables_dir))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model learnt from the labelled ones of ``docs`` that are not held out."""
    labels = table(docs.sparkSession, tables_dir, "labels").filter(~held_out() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.train(docs.select("doc_id", "text").join(bounded_broadcast(labels, MAX_LABELS), "doc_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding vector and the group that it belongs to."""
    linked = vector_links.add_links(table(spark, tables_dir, "embeddings"), MIN_COSINE)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.add_passages(docs, table(spark, tables_dir, "benchmark"), PHRASE_WORDS)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["n_words"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    F.sha2(F.encode(F.array_join("item_ids", ","), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(~held_out()).select("text", "lang"))
    return language_id.add_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)
