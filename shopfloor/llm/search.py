"""Ranked lexical search that scans the documents instead of an index of them.

All terms of the queries form one Aho-Corasick automaton. Its keys carry a
blank on either side, and every separator of a text counts as a blank, so only
whole terms are found. One scan counts the documents of each term, a second one
scores: the automaton gives the places of terms in a text, each term leads to
the queries that hold it, and every task keeps the best documents of a query.
The documents are never shuffled; only those lists of the best are.

Scores are BM25 (k1 = 1.2, b = 0.25) in whole numbers, so they don't depend on
the order in which terms are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.hashing import Texts, slices

#: Bytes of queries per automaton; more queries are answered in several scans.
BLOCK_BYTES = 16 << 20
#: Scores held at a time, as documents times queries.
CELLS = 1 << 21

#: Terms are runs of digits, letters and all characters beyond ASCII; A-Z become lower case, all else a blank.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_TERM = np.frombuffer(_PLAIN, np.uint8) != 32
_HIT = np.dtype([("end", np.int64), ("term", np.int64)])


def terms_of(text: str | None) -> list[str]:
    return (text or "").encode().translate(_PLAIN).decode().split(" ")


class Queries:
    """The terms of some queries, and for each term the queries that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        held = [(term, query) for query, text in enumerate(texts) for term in terms_of(text) if term]
        self.terms = sorted({term for term, _ in held})
        number = {term: k for k, term in enumerate(self.terms)}
        pairs = np.array([(number[term], query) for term, query in held], np.int64).reshape(-1, 2)
        pairs, self.times = np.unique(pairs, axis=0, return_counts=True)
        self.query = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))
        self.size = len(texts)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, term in enumerate(self.terms):
            found.add_word(f" {term} ", k)
        found.make_automaton()
        return found


def scan(texts: pa.Array, automaton: ahocorasick.Automaton, terms: int) -> tuple[np.ndarray, ...]:
    """Length of each text in terms, and (text, term, count) of the automaton's terms found, by text and term."""
    whole = Texts(texts)
    term = _TERM[whole.data]
    starts = term.copy()
    starts[1:] &= ~term[:-1]
    edges = whole.offsets[:-1][np.diff(whole.offsets) > 0]
    starts[edges] = term[edges]
    total = np.concatenate(([0], np.cumsum(starts)))
    length = total[whole.offsets[1:]] - total[whole.offsets[:-1]]

    bounds = np.cumsum(pc.utf8_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    data, offsets = whole.data.tobytes().translate(_PLAIN), whole.offsets.tolist()
    joined = " ".join(["", *(data[a:b].decode() for a, b in zip(offsets, offsets[1:])), ""])
    hits, keys, counts = automaton.iter(joined), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(some := np.fromiter(islice(hits, 1 << 20), _HIT)):
        key, count = np.unique(np.searchsorted(bounds, some["end"]) * terms + some["term"], return_counts=True)
        keys.append(key)
        counts.append(count)
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.zeros(len(key), np.int64)
    np.add.at(count, place, np.concatenate(counts))
    return length, key // max(terms, 1), key % max(terms, 1), count


def best(found: pa.Table, top: int) -> pa.Table:
    """The first ``top`` rows of each query: highest score, then least doc_id, those without an id last."""
    found = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < top))


def statistics(docs: DataFrame, queries) -> tuple[int, int, np.ndarray]:
    """Number of documents that have terms, all their terms, and the number of documents of each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, size = queries.value.automaton(), len(queries.value.terms)
        seen = np.zeros(size + 2, np.int64)
        for batch in batches:
            for some in slices(batch, 0):
                length, _, term, _ = scan(some.column(0), automaton, size)
                seen[:size] += np.bincount(term, minlength=size)[:size]
                seen[size:] += (np.count_nonzero(length), length.sum())
        yield pa.record_batch([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["term", "seen"])

    size = len(queries.value.terms)
    sums = docs.select("text").mapInArrow(count, "term long, seen long").groupBy("term").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(size + 2, np.int64)
    seen[sums["term"].to_numpy()] = sums["seen"].to_numpy()
    return int(seen[size]), int(seen[size + 1]), seen[:size]


def scored(docs: DataFrame, queries, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task."""
    n_docs, n_terms, held = statistics(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        automaton, size = asked.automaton(), len(asked.terms)
        kept, least = None, np.ones(asked.size, np.int64)  # a score counts from the least of a full list on
        for batch in batches:
            for some in slices(batch, 1):
                length, doc, term, count = scan(some.column(1), automaton, size)
                norm = 75 + 25 * length * n_docs // max(n_terms, 1)
                gain = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[doc]))
                step = max(1, CELLS // asked.size)
                for start in range(0, len(length), step):
                    a, b = np.searchsorted(doc, (start, start + step))
                    fan = asked.first[term[a:b] + 1] - asked.first[term[a:b]]
                    ends = np.cumsum(fan)
                    posting = np.arange(fan.sum()) + np.repeat(asked.first[term[a:b]] - (ends - fan), fan)
                    scores = np.zeros(min(step, len(length) - start) * asked.size, np.int64)
                    np.add.at(scores, np.repeat((doc[a:b] - start) * asked.size, fan) + asked.query[posting],
                              np.repeat(gain[a:b], fan) * asked.times[posting])
                    row, query = np.nonzero(scores.reshape(-1, asked.size) >= least)
                    if not len(row):
                        continue
                    found = pa.table({"query": query, "doc_id": some.column(0).take(pa.array(row + start)),
                                      "score": scores.reshape(-1, asked.size)[row, query]})
                    kept = best(found if kept is None else pa.concat_tables([kept, found]), top)
                    query = kept["query"].to_numpy()
                    full = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == top - 1)
                    least[query[full]] = kept["score"].to_numpy()[full]
        if kept is not None:
            yield from kept.combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"query long, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Ranks count from 1 without gaps; equal scores go by ascending doc_id, and
    documents without an id come last among them. Only documents that share a
    term of some weight with the item are ranked. Null and blank texts match
    nothing. Each row of ``docs`` is a document, copies too. Texts of one
    item_id, null included, are one item. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = (items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
                  .withColumn("bytes", F.octet_length("text")))
    blocks = (texts.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):  # one, unless the queries are a corpus of their own
        asked = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        if not len(asked):
            continue
        queries = spark.sparkContext.broadcast(Queries(asked["text"].to_pylist()))
        names = spark.createDataFrame(pa.table({"query": np.arange(len(asked)), "item_id": asked["item_id"]}))
        some = scored(docs, queries, top).join(F.broadcast(names), "query").select("item_id", "doc_id", "score")
        found = some if found is None else found.union(some)
    if found is None:
        kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((items, "item_id"), (docs, "doc_id"))]
        return spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                 .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
