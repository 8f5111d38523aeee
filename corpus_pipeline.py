"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, as a stored table, and returns
the documents it keeps itself; the last one returns their tokens. All columns
of the documents pass through unchanged but for the text that is cut. Null and
empty texts are documents like any other, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.bpe import encode_documents
from shopfloor.llm.columns import free_names
from shopfloor.llm.line_chunks import remove_repeated_chunks
from shopfloor.llm.lines import identity
from shopfloor.llm.simhash import near_duplicates
from shopfloor.llm.templates import find_benchmark_items
from shopfloor.llm.toxicity import is_held_out, score_toxicity
from shopfloor.session import run_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    (score,) = free_names(docs, "score")
    return score_toxicity(docs, labels, score=score).where(F.col(score) < 0.5).drop(score)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that an earlier document holds; drop documents of which nothing else was left.

    A column n_chars follows the text.
    """
    (cuts,) = free_names(docs, "cuts")
    kept = remove_repeated_chunks(docs, cuts).where(rf"`{cuts}` = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        size = F.when(F.col(cuts) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", size)
    return kept.drop(cuts)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the first by id; those without an id come last.

    Of rows equal in id and text one stays.
    """
    (key,) = free_names(docs, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", identity().alias("content")))
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle=3)
    first = groups.select(F.col("component_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*(F.col(f"`{c}`") for c in docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, with or without an id."""
    (key,) = free_names(docs, "row_key")
    keyed = docs.withColumn(key, identity())
    found = find_benchmark_items(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each returns is stored in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
