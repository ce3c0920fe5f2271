"""Training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes every stage's result as
Parquet and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.llm import contamination, packing, queries, simhash_links, toxicity
from statharmony.llm.batches import table, tokenizer_file, written


def boxed(docs: DataFrame) -> DataFrame:
    """``docs`` as ``text`` and one ``doc`` with all other columns, whose names then clash with nothing."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))


def unboxed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in columns])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject. NULL and empty texts
    stay unless most labelled texts are toxic; repeated rows share one fate."""
    scored = toxicity.add_scores(boxed(docs), queries.toxicity_model(docs, sf_dir))
    return unboxed(scored.filter(F.col("score") < queries.TOXIC_FROM), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id,
    NULL last (of equal ids, one of them). All texts without a word, NULL
    included, are copies of each other."""
    marked = simhash_links.add_fingerprint(boxed(docs), queries.SHINGLE_WORDS).withColumn("row", F.monotonically_increasing_id())
    marked = written(marked, "fingerprinted")
    ids = marked.select(F.col("doc.doc_id").alias("doc_id"), "row", "simhash")
    groups = simhash_links.near_copies(ids.select("doc_id", "simhash"), queries.MAX_BITS)
    first = (ids.join(groups, "simhash")
             .groupBy(F.coalesce("component_id", "simhash").alias("group"), F.col("component_id").isNull())
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")).select("first.row"))
    return unboxed(marked.join(first, "row", "left_semi"), docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the passages of benchmark items cut out of their texts
    and ``n_chars`` counted anew where one was. NULL and empty texts stay as they are."""
    found = contamination.add_passages(boxed(docs), table(spark, sf_dir, "benchmark"), queries.PHRASE_WORDS)
    cut = contamination.remove_passages(found)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("doc.n_chars"))
        cut = cut.withColumn("doc", F.col("doc").withField("n_chars", n_chars))
    return unboxed(cut, docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the documents of each, in order, and its token ids. A
    NULL or empty text is the end mark alone; repeated rows are packed one by one."""
    return packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"), 2, queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
