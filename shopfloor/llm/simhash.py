"""Near-duplicates by SimHash, found through deletion variants.

Fingerprints are cut into two segments of 32 bits. Of two fingerprints that
differ in at most two bits, one segment then differs in at most one, so both
share a variant of that segment with one bit wiped out. Fingerprints are
filed under all 64 variants, meet by equality and are verified bit by bit.

A variant shared by many fingerprints is not expanded into pairs: its members
are filed again under a second wiped-out bit. All that share both bits lie
within the distance of each other, so one link to the first of them keeps
every connection at linear cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.graph import connected_components
from shopfloor.session import shared_dir

SEED = 42
ONE = np.uint64(1)
#: Groups of up to this many fingerprints are compared with each other directly.
SMALL = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over the XXH64 of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                      np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        some = hashes[begin:begin + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def star(prints: np.ndarray, bit: int) -> np.ndarray:
    """For fingerprints that agree in one segment but for ``bit``: the index of the first each is connected to.

    A pair differs in ``bit`` and one bit more, or, with equal segments, in two
    bits of the other segment; the latter are looked for in one variant of 32.
    """
    pairs = [(bit, other) for other in range(64) if other != bit]
    if bit % 32 == 0:
        pairs += combinations(range(32 - bit, 64 - bit), 2)
    label = np.arange(len(prints))
    while True:
        before = label.copy()
        for pair in pairs:
            wiped = prints & ~np.uint64(1 << pair[0] | 1 << pair[1])
            order = np.argsort(wiped, kind="stable")
            first = np.flatnonzero(np.concatenate(([True], wiped[order][1:] != wiped[order][:-1])))
            least = np.minimum.reduceat(label[order], first)
            label[order] = np.repeat(least, np.diff(first, append=len(order)))
        if np.array_equal(before, label):
            return label


def links(variant: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal variants; rows are sorted by variant and groups are whole."""
    bit = (variant >> 32).astype(np.uint64)
    segment = np.where(bit < 32, np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))
    start = np.flatnonzero(np.concatenate(([True], variant[1:] != variant[:-1])))
    size = np.diff(start, append=len(variant))
    sources, targets = [], []
    for step in range(1, SMALL):
        near = np.flatnonzero((variant[step:] == variant[:-step]) & (np.repeat(size, size)[step:] <= SMALL))
        differ = prints[near] ^ prints[near + step]
        inside = differ & segment[near]
        # a pair with equal segments shares all their variants: it counts in the first one only
        told = (inside == ONE << bit[near]) | ((inside == 0) & (bit[near] % np.uint64(32) == 0))
        near = near[told & (np.bitwise_count(differ) <= distance)]
        sources.append(prints[near])
        targets.append(prints[near + step])
    for k in np.flatnonzero(size > SMALL):
        group, at = prints[start[k]:start[k] + size[k]], int(bit[start[k]])
        values = np.unique(group >> np.uint64(at) & ONE)
        if len(values) == 2 or at % 32 == 0:
            first = star(group, at)
            other = np.flatnonzero(first != np.arange(len(group)))
            sources.append(group[other])
            targets.append(group[first[other]])
    return np.concatenate(sources), np.concatenate(targets)


def near_prints(prints: DataFrame) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints (column ``print``) within two bits of each other."""
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    variants = (prints.select("print", bit)
                .withColumn("segment", F.expr("IF(bit < 32, print & 4294967295L, shiftrightunsigned(print, 32))"))
                .select(F.expr("segment & ~shiftleft(1L, bit % 32) | shiftleft(CAST(bit AS BIGINT), 32)").alias("variant"), "print"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(variant: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            src, dst = links(variant, found.view(np.uint64), 2)
            return pa.record_batch([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            variant, found = (batch.column(k).to_numpy() for k in (0, 1))
            if not len(variant):
                continue
            last = int(np.searchsorted(variant, variant[-1]))  # the last group may go on in the next batch
            if last:
                held.append((variant[:last], found[:last]))
                yield linked(*(np.concatenate(x) for x in zip(*held)))
                held = []
            elif held and held[-1][0][-1] != variant[0]:
                yield linked(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((variant[last:], found[last:]))
        if held:
            yield linked(*(np.concatenate(x) for x in zip(*held)))

    return (variants.repartition("variant").sortWithinPartitions("variant")
                    .mapInArrow(verify, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id for every row of ``docs`` (doc_id, text).

    Fingerprints link at two differing bits or fewer; ``component_id`` is the
    least doc_id reachable over links. Letters A-Z count as lower case. Null
    and blank texts have fingerprint zero and link like any other; a text
    shorter than a shingle is one shingle. Rows without an id take part but
    never name a group.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    found = docs.select("doc_id", simhash("text").alias("print")).checkpoint()
    first = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    members = connected_components(near_prints(first.select("print")))
    groups = (first.join(members, F.col("print") == F.col("vertex"), "left")
                   .select("print", "first", F.coalesce("component", "print").alias("component")))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = groups.join(least, "component").select("print", "component_id")
    return (found.join(ids, "print")
                 .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3)
