"""Exact token counts, with huge documents counted in overlapping chunks.

A document longer than a chunk is cut into chunks that overlap and are spread
over the cluster. Both chunks at a cut encode the overlap, with offsets. The
counts are spliced where both have the same two tokens on either side of white
space: the tokenizer never looks across it, so nothing before such a place
can change a token behind it, or the reverse. Where an overlap has no such
place, the document is cut again with a wider one, until one is found or a
single chunk holds the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.bpe import encode_words, load_tokenizer, read_definition
from shopfloor.llm.hashing import slices
from shopfloor.session import shared_dir

CHUNKS = "doc long, doc_id {id}, n_bytes long, last int, chunk int, start long, text string"
EDGES = "doc long, doc_id {id}, n_bytes long, last int, chunk int, tokens long, places array<long>, before array<long>"


@lru_cache(maxsize=2)
def known_words(definition: str) -> dict[bytes, int]:
    """Tokens of the words that this worker has met, also in earlier tasks."""
    return {}


def word_counts(definition: str, texts: list[bytes | None], most: int = 300_000) -> list[int]:
    """Tokens of each text, from those of its words; up to about ``most`` words are remembered."""
    known = known_words(definition)
    if len(known) > most:
        known.clear()
    split = [(text or b"").split() for text in texts]
    new = list(set().union(*split).difference(known))
    if new:
        known.update(zip(new, map(len, encode_words(load_tokenizer(definition), new))))
    return [sum(map(known.__getitem__, words)) for words in split]


def stable_places(ids: list[int], offsets: list[tuple[int, int]], start: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters at which a token begins after white space, and how many tokens lie before each."""
    if not ids:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    begin, end = np.array(offsets, np.int64).T
    at = np.flatnonzero(begin[1:] > end[:-1]) + 1
    return begin[at] + start, at


def splice(chunks: list[dict]) -> int | None:
    """Tokens of a document from its chunks in order; None if two neighbours share no stable place."""
    total, skipped = 0, 0
    for this, after in zip(chunks, chunks[1:]):
        shared, here, there = np.intersect1d(this["places"], after["places"], return_indices=True)
        if not len(shared):
            return None
        middle = len(shared) // 2
        total += this["before"][here[middle]] - skipped
        skipped = after["before"][there[middle]]
    return total + chunks[-1]["tokens"] - skipped


def count_tokens(docs: DataFrame, tokenizer: str | None = None, chunk: int = 1 << 15, overlap: int = 1 << 9) -> DataFrame:
    """doc_id, n_bytes, n_tokens for every row of ``docs`` (doc_id, text), over the whole texts.

    ``chunk`` and ``overlap`` are in characters. Null and blank texts have no
    tokens. Special strings inside a text count as the library takes them.
    """
    shared_dir(docs.sparkSession)
    definition = read_definition(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = F.length("text") <= chunk

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, 1):
                texts = some.column(1).cast(pa.large_binary()).to_pylist()
                yield pa.record_batch([some.column(0), pa.array(map(len, texts), pa.int64()), pa.array(word_counts(definition, texts), pa.int64())],
                                      ["doc_id", "n_bytes", "n_tokens"])

    def cut(width: int):
        def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    text = row["text"]
                    last = max(0, -(-(len(text) - width) // chunk) - 1)
                    for k in range(last + 1):
                        values = [row["doc"], row["doc_id"], len(text.encode()), last, k, k * chunk, text[k * chunk:(k + 1) * chunk + width]]
                        yield pa.record_batch([pa.array([v], t) for v, t in zip(values, (
                            pa.int64(), batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()))],
                            ["doc", "doc_id", "n_bytes", "last", "chunk", "start", "text"])
        return chunks

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = load_tokenizer(definition).encode(batch.column("text")[k].as_py(), add_special_tokens=False)
                places, before = stable_places(found.ids, found.offsets, batch.column("start")[k].as_py())
                yield pa.record_batch([*(batch.column(c).slice(k, 1) for c in ("doc", "doc_id", "n_bytes", "last", "chunk")),
                                       pa.array([len(found.ids)], pa.int64()), pa.array([places]), pa.array([before])],
                                      ["doc", "doc_id", "n_bytes", "last", "chunk", "tokens", "places", "before"])

    def join(chunks: pa.Table) -> pa.Table:
        """One row for each row of the document: equal rows send equal chunks."""
        found = chunks.sort_by("chunk").to_pylist()
        copies = [c for c in found if c["chunk"] == 0]
        tokens = splice(list({c["chunk"]: c for c in found}.values()))
        return pa.table([pa.array([c["doc"] for c in copies], pa.int64()),
                         pa.array([c["doc_id"] for c in copies], chunks.schema.field("doc_id").type),
                         pa.array([c["n_bytes"] for c in copies], pa.int64()), pa.array([tokens] * len(copies), pa.int64())],
                        ["doc", "doc_id", "n_bytes", "n_tokens"])

    counted = rows.where(short).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    left = rows.where(~short).withColumn("doc", F.xxhash64("doc_id", "text")).select("doc", "doc_id", "text")
    while True:
        spliced = (left.mapInArrow(cut(overlap), CHUNKS.format(id=kind)).repartition("doc", "chunk")
                       .mapInArrow(encode, EDGES.format(id=kind))
                       .groupBy("doc").applyInArrow(join, f"doc long, doc_id {kind}, n_bytes long, n_tokens long").checkpoint())
        counted = counted.union(spliced.where("n_tokens IS NOT NULL").drop("doc"))
        failed = spliced.where("n_tokens IS NULL").select("doc").distinct()
        if failed.isEmpty():
            return counted
        left, overlap = left.join(failed, "doc", "left_semi"), overlap * 16


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it outgrows a context of 2,048."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > 2048)
