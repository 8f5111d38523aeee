"""Quality rules: plain counts on a text, and lines that a host repeats.

A line that stands in many documents of one host is navigation, a notice or
an advert. Lines are normalised and hashed, the documents of each host that
hold a line are counted, and lines above the limit are removed. The limit is a
share of the host's documents, so small and large hosts are cleaned alike. A
document left with too little of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.lines import identity, let, without

SPACE = r"\\x20\\x09-\\x0D"


def repeated_words() -> Column:
    """Words within windows of three words that occur twice or more in the text, from the array column ``triples``.

    Hashes are sorted with their places, so equal windows lie side by side.
    """
    return F.expr("""IF(size(array_distinct(triples)) = size(triples), 0L,
        aggregate(array(sort_array(transform(triples, (h, i) -> named_struct('h', h, 'i', i)))), 0L, (none, sorted) ->
            aggregate(array(sort_array(transform(
                filter(transform(sorted, (x, k) -> IF(get(sorted, k - 1).h <=> x.h OR get(sorted, k + 1).h <=> x.h, x.i, NULL)),
                       i -> i IS NOT NULL), i -> i))), 0L, (zero, places) ->
                aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1), p + 3) - p)), 0L, (sum, n) -> sum + n))))""")


def base_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts of words, characters, symbols, repeated lines and repeated words, over whole texts."""
    return (docs.withColumn("body", F.coalesce("text", F.lit("")))
                .withColumn("words", F.expr(f"filter(split(body, '[{SPACE}]+'), word -> word != '')"))
                .withColumn("triples", F.expr(let("w", "words", """IF(size(w) < 3, CAST(array() AS ARRAY<BIGINT>),
                    transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))""")))
                .withColumn("full_lines", F.expr(f"filter(split(body, '\\n'), line -> line RLIKE '[^{SPACE}]')"))
                .withColumn("n_words", F.size("words").cast("long"))
                .withColumn("word_chars", F.length(F.translate("body", " \t\n\x0b\f\r", "")).cast("long"))
                .withColumn("n_symbols", (F.length("body") - F.length(F.translate("body", "#*$%&|<>", ""))).cast("long"))
                .withColumn("n_dup_lines", (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"))
                .withColumn("n_repeat_words", repeated_words())
                .drop("body", "words", "triples", "full_lines"))


def apply_rules(docs: DataFrame, host: str = "source", most_documents: int = 5, most_share: float = 0.06,
                least_left: float = 0.5) -> DataFrame:
    """doc_id, text, the counts of ``base_counts``, base_failed, left_share and kept for every row of ``docs``.

    ``text`` is without the lines that stand in more than ``most_documents``
    documents of one host and in more than ``most_share`` of its documents; ``left_share`` is the share of its characters left.
    Rejected are texts under 50 words, texts of which over half is repeated
    and texts with less than ``least_left`` left. Null texts have no words and
    are rejected; documents without a host share one. Rows equal in id and
    text count as one document.
    """
    rows = docs.select("doc_id", "text", F.coalesce(host, F.lit("")).alias("host")).withColumn("doc", identity())
    lines = (rows.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
                 .select("doc", "host", F.posexplode_outer("lines").alias("place", "line")).where(f"line RLIKE '[^{SPACE}]'")
                 .select("doc", "host", "place", F.length("line").alias("chars"),
                         F.xxhash64(F.lower(F.trim(F.regexp_replace("line", "[0-9]+", "0")))).alias("hash")))
    hosts = rows.select("host", "doc").distinct().groupBy("host").agg(F.count("*").alias("all_documents"))
    frequent = (lines.groupBy("host", "hash", "doc").agg(F.lit(1).alias("one"))
                     .groupBy("host", "hash").agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents)
                     .join(hosts, "host").where(F.col("documents") > most_share * F.col("all_documents")).select("host", "hash"))
    removed = (lines.join(frequent, ["host", "hash"])
                    .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("place", "chars"))).alias("removed"))
                    .select("doc", F.col("removed.place").alias("gone"),
                            F.expr("aggregate(removed, 0L, (sum, line) -> sum + line.chars)").alias("gone_chars")))
    counted = base_counts(rows).withColumn("chars", F.expr("length(replace(text, '\n', ''))"))
    joined = (counted.join(removed, "doc", "left").withColumn("lines", F.split("text", "\n", -1))
                     .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
                     .withColumn("left_share", F.expr("IF(chars > 0, 1 - coalesce(gone_chars, 0) / chars, 0D)")))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.expr(without("lines", "gone")), "\n"))
    return joined.select("doc_id", text.alias("text"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "left_share", (~F.col("base_failed") & (F.col("left_share") >= least_left)).alias("kept"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet")).drop("text", "left_share")
