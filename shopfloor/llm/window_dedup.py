"""Removing repeated token windows.

A Rabin-Karp hash is taken of every window of ``size`` consecutive words. The
hashes of the whole corpus are counted in buckets, and windows that occur
more than once merge into maximal intervals of words to remove. Windows are
judged on the input, so every copy of a repeated passage goes, the first one
included. Two different windows share a 64-bit hash with a probability of
about (number of windows) / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.hashing import Rolling, Texts
from shopfloor.llm.repeats import Corpus, Keys


def word_windows(texts: Texts, size: int) -> Keys:
    """Hash, text and first word of every window that lies within one text."""
    starts, ends, first = texts.words()
    hashes = Rolling(texts.rolling().ranges(starts, ends)).windows(size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:len(hashes)] == text[size - 1:]) if len(hashes) else np.empty(0, np.int64)
    return hashes[inside], text[inside], inside - first[text[inside]]


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in an interval [start, start + size) of any start."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_windows(docs: DataFrame, size: int = 35) -> DataFrame:
    """doc_id, kept_text, n_words, n_removed for every row of ``docs`` (doc_id, text).

    ``kept_text`` holds the words that no repeated window covers, joined by
    one space. A null or blank text has no words and stays empty; texts
    shorter than a window are kept whole. Equal rows are copies of each other.
    """
    corpus = Corpus(docs)

    def cut(rows: pa.Table, places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        kept, total, removed = [], [], []
        for doc, text in zip(rows.column("doc").to_pylist(), rows.column("text").cast(pa.large_binary())):
            words = (text.as_py() or b"").split()
            total.append(len(words))
            if doc in places:
                gone = covered(places[doc], size, len(words))
                words = list(compress(words, ~gone))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([rows.column("doc_id").combine_chunks(), pa.array(kept, pa.binary()).cast(pa.string()),
                               pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                              ["doc_id", "kept_text", "n_words", "n_removed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept_text string, n_words long, n_removed long"
    return corpus.apply(corpus.repeated_places(lambda texts: word_windows(texts, size)), cut, schema)


def window_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 35 words that stand elsewhere too are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (remove_repeated_windows(docs, size=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
