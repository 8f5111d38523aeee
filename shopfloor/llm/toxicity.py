"""Toxicity scores from class-conditional Kneser-Ney language models.

Two character models, one of toxic and one of ordinary text, give each
character's probability after the six before it in its word. Both discount
their own counts and back off to the same lower order: the number of different
contexts an ending has in the whole corpus. A rare expression thus gets the
same small probability from both and weighs little, while new forms of a known
slur share most of its characters. The difference of the log-likelihoods,
normalised by length, and the words that stand out most are turned into a
probability by a logistic regression, on labelled rows that the models have
not seen.

Language models and regression learn from at most ``per_class`` labelled rows
of either class; the shared counts cover every document. The model is sent to
the executors as one sorted table. It holds the n-grams of labelled texts only, so
it grows with them and not with the corpus; any other n-gram is no evidence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.hashing import mix, slices
from shopfloor.session import shared_dir

ORDER = 7
#: Length of the n-grams that every document adds to the shared counts.
SHARED = 5
DISCOUNT = 0.75
#: Weight of the shared counts after every context, in characters: what was seen once or twice says little.
STRENGTH = 20
#: Characters around every word; no word holds them, as both part words.
PAD, END = b"\t" * (ORDER - 1), b"\n"
FEATURES = ("mean", "peak", "second")
#: Text taken apart at a time; its n-grams need about a hundred times as much memory.
SLICE_BYTES = 1 << 20
#: Words that a task remembers at most, besides those of the slice at hand.
KNOWN_WORDS = 150_000


def character_grams(words: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words in one padded row; end and hash of each of its n-grams, and the word each belongs to."""
    text = (PAD + (END + PAD).join(words) + END).decode().lower()
    codes = np.frombuffer(bytearray(text.encode("utf-32-le")), np.uint32)
    codes[(codes >= 48) & (codes <= 57)] = 48
    ends = np.flatnonzero(codes != PAD[0])
    value = np.zeros(len(ends), np.uint64)
    for back in range(order - 1, -1, -1):
        value = value * np.uint64(0x100000001B3) + codes[ends - back]
    last = codes[ends] == END[0]
    return codes, ends, mix(value), np.cumsum(last) - last


def spell(codes: np.ndarray, ends: np.ndarray, order: int) -> pa.Array:
    """The n-grams with these ends as strings."""
    codes = codes[ends[:, None] + np.arange(1 - order, 1)]
    sizes = 1 + sum((codes >= least).astype(np.int32) for least in (0x80, 0x800, 0x10000))  # bytes of a character in UTF-8
    offsets = np.append(0, np.cumsum(sizes.sum(axis=1))).astype(np.int32)
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(codes.tobytes().decode("utf-32-le").encode()))


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic or null) → the short n-grams of all texts, and the long ones of labelled texts with their counts in either class.

    Short n-grams aren't counted, it only matters which there are. So each word
    gives them once, and again only after it was forgotten.
    """
    known: set[bytes] = set()
    for batch in batches:
        for some in slices(batch, 0, SLICE_BYTES):
            counts, new = {1: Counter(), 0: Counter()}, set()
            for text, toxic in zip(some.column(0).cast(pa.large_binary()).to_pylist(), some.column(1).to_pylist()):
                words = (text or b"").split()
                new.update(words)
                if toxic is not None:
                    counts[toxic].update(words)
            if len(known) > KNOWN_WORDS:
                known = set()
            new -= known
            known |= new
            for order, words in ((SHARED, list(new)), (ORDER, list(counts[1] | counts[0]))):
                if not words:
                    continue
                codes, ends, grams, word = character_grams(words, order)
                grams, first, number = np.unique(grams, return_index=True, return_inverse=True)
                sums = [np.bincount(number, np.array([counts[c][w] for w in words], float)[word], len(grams)) if order == ORDER
                        else np.zeros(len(grams)) for c in (1, 0)]
                yield pa.record_batch([spell(codes, ends[first], order), pa.array(grams.view(np.int64)), *map(pa.array, sums)],
                                      ["gram", "hash", "toxic", "ordinary"])


def add_up(counted: DataFrame) -> DataFrame:
    """The counts of each n-gram in all texts.

    The n-gram is part of the key, though its hash would do: Spark sorts all rows
    of a task to find a least string, but adds numbers up in a table of the keys.
    """
    return counted.groupBy("hash", "gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def differences(counted: DataFrame) -> DataFrame:
    """(hash, difference): log-likelihood of an n-gram's last character in toxic less that in ordinary text, where they differ."""
    grams = (add_up(counted).checkpoint()  # read three times below, and far smaller than the texts
                    .withColumn("context", F.expr(f"left(gram, {ORDER - 1})")).withColumn("ending", F.expr("right(gram, 3)")))
    endings = grams.where(F.length("gram") == SHARED).groupBy("ending").agg(F.count("*").alias("seen"))
    grams = grams.where(F.length("gram") == ORDER)
    shared = endings.groupBy(F.expr("left(ending, 2)").alias("before")).agg(F.sum("seen").alias("all"), F.count("*").alias("kinds"))
    backoff = (endings.join(shared, F.expr("left(ending, 2)") == F.col("before"))
                      .select("ending", F.expr(f"(seen - {DISCOUNT} + {DISCOUNT} * kinds / 256) / all").alias("lower")))
    contexts = grams.groupBy("context").agg(*(f(c) for c in ("toxic", "ordinary") for f in (
        lambda c: F.sum(c).alias(f"{c}_all"), lambda c: F.count_if(F.col(c) > 0).alias(f"{c}_kinds"))))

    def likelihood(c: str) -> str:
        return f"ln((greatest({c} - {DISCOUNT}, 0) + ({STRENGTH} + {DISCOUNT} * {c}_kinds) * lower) / ({c}_all + {STRENGTH}))"

    return (grams.join(contexts, "context").join(backoff, "ending")
                 .selectExpr("hash", f"CAST({likelihood('toxic')} - {likelihood('ordinary')} AS FLOAT) AS difference"))


def measure(table):
    """A function of a text column that gives ``FEATURES``: the mean difference of a character, and the two words that stand out most."""
    @F.arrow_udf(", ".join(f"{c} double" for c in FEATURES))
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, int] = defaultdict(lambda: len(known))  # numbers of words, by which the arrays have their sums and sizes
        sums, sizes = np.empty(0), np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for some in slices(pa.record_batch([batch], ["text"]), 0, SLICE_BYTES):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                    sums, sizes = sums[:0], sizes[:0]
                split = [(text or b"").split() for text in some.column(0).cast(pa.large_binary()).to_pylist()]
                words = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
                new = list(islice(known, len(sums), None))
                if new:
                    _, _, grams, word = character_grams(new)
                    hashes, values = table.value
                    near = np.searchsorted(hashes, grams)
                    found = np.where(hashes[near] == grams, values[near], 0)
                    sums = np.append(sums, np.bincount(word, found, len(new)))
                    sizes = np.append(sizes, np.bincount(word, minlength=len(new)))
                stops = np.cumsum([len(s) for s in split])[:-1]
                for total, size in zip(np.split(sums[words], stops), np.split(sizes[words], stops)):
                    if not len(total):
                        rows.append((0.0, 0.0, 0.0))
                        continue
                    top = np.sort(total)[-2:]
                    rows.append((total.sum() / size.sum(), max(top[-1], 0.0), max(top[0], 0.0) if len(total) > 1 else 0.0))
            columns = np.array(rows, float).reshape(-1, len(FEATURES)).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], list(FEATURES))

    return features


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 20_000, score: str = "score") -> DataFrame:
    """``docs`` (doc_id, text, ...) with a ``score`` from 0 to 1, learnt from ``labels`` (doc_id, toxic 0/1).

    Scores depend on the text alone. Null and blank texts get the score of a
    text without any evidence. Labels that are null are ignored, and of
    conflicting ones toxic holds. Without labels of both classes every score
    is 0. Rows equal in id and text have equal scores. A column of ``docs``
    called like ``score`` is replaced, all others pass through.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    shared_dir(spark)
    docs = docs.drop(score)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # at most per_class ids of each class: bounded, so the texts stay where they are
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(per_class) for c in (0, 1)]
    sample = chosen[0].union(chosen[1]).withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).toPandas()
    if sample.groupby("held")["toxic"].nunique().tolist() != [2, 2]:
        return docs.withColumn(score, F.lit(0.0))
    sample = spark.createDataFrame(sample, f"doc_id {kind}, toxic int, held boolean")
    texts = docs.select("doc_id", "text")
    counted = (texts.join(F.broadcast(sample.where("NOT held").select("doc_id", "toxic")), "doc_id", "left")
                    .select("text", "toxic").mapInArrow(gather, "gram string, hash long, toxic double, ordinary double"))
    model = differences(counted).toArrow()
    hashes = model["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    # the greatest number closes the table, so that every search ends within it
    table = spark.sparkContext.broadcast((np.append(hashes[order], np.uint64(2**64 - 1)),
                                          np.append(model["difference"].to_numpy()[order], np.float32(0))))
    features = measure(table)
    held = texts.join(F.broadcast(sample.where("held").select("doc_id", "toxic")), "doc_id")
    seen = held.select(features("text").alias("found"), "toxic").select("found.*", "toxic").toPandas()
    weights = fit_logistic(seen[list(FEATURES)].to_numpy(), seen["toxic"].to_numpy(float)).tolist()

    def probability(found: F.Column) -> F.Column:
        return 1 / (1 + F.exp(-sum((found[c] * w for c, w in zip(FEATURES, weights)), F.lit(weights[-1]))))

    # computed once for each row: a lambda's argument is never copied into its body
    return docs.withColumn(score, F.transform(F.array(features("text")), probability)[0])


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed fifth of the ids, kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by models that have not seen the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    return (score_toxicity(docs, labels)
            .select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
