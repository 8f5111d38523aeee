"""Ranked search, vector clusters and source mixes against plain restatements, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopfloor.llm import centroids, mixture, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def ranked(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    """All scores, one document and item at a time."""
    terms = [(k, Counter(re.findall(TERM, lower(t or "")))) for k, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for k, c in terms:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in re.findall(TERM, lower(text or "")) if c[t])
            if score > 0:
                scores.append((-score, k is None, k))
        found |= {(item, rank, k, -score) for rank, (score, _, k) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("cells, top", [(1 << 21, 20), (7, 2)])
def test_search_ranks_like_scoring_every_pair(spark, monkeypatch, cells, top):
    monkeypatch.setattr(search, "CELLS", cells)
    rng = random.Random(3)
    words = ["a", "B", "ab", "abc", "é", "É", "x1", "1x", "東京", "😀", "ſ", "the"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "-", "_", ", ", "\x00", "'"]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 40))) for k in range(60)] + [(60, None), (61, ""), (62, " ., "), (None, "abc the"), (64, "abc " * 3000)]
    docs += [(70 + k, docs[3][1]) for k in range(5)]
    items = {1: "the abc, The ABC!", 2: "é É 1x", 3: None, 4: "", 5: "nowhere", 6: "東京 x1 😀 ſ S", 7: text(30)}
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, query int, score int").repartition(5)
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    assert set(map(tuple, search.rank_documents(table, asked, top).collect())) == ranked(docs, items, top)
    assert search.rank_documents(table.limit(0), asked).count() == search.rank_documents(table, asked.limit(0)).count() == 0


def test_search_in_several_scans_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k} w{k + 1} common") for k in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"w{k} w{k + 3} common") for k in range(20)], "item_id int, text string")
    whole = set(map(tuple, search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(search, "BLOCK_BYTES", 60)
    assert set(map(tuple, search.rank_documents(docs, items).collect())) == whole and len(whole) > 20


def clustered(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list]:
    """Every vector compared with every centroid."""
    start = sorted(vectors, key=lambda v: hashlib.sha256(f"2:{v}".encode()).hexdigest())[:k]
    centres = [vectors[v] for v in start]
    assign = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        members = defaultdict(list)
        for x in vectors.values():
            members[assign(x)[1]].append(x)
        centres = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else c for n, c in enumerate(centres)]
    return {v: assign(x)[::-1] for v, x in vectors.items()}, centres


def test_clusters_equal_comparing_every_centroid(spark):
    rng = random.Random(6)
    rows = {k: [rng.gauss(k % 4 / 3, 0.2) for _ in range(6)] for k in range(150)}
    rows |= {k: [rng.choice([0.0, 0.5]) for _ in range(6)] for k in range(150, 230)}  # many ties and equal rows
    rows |= {230: [3e9] * 6, 231: [-1e30] + [0.0] * 5}
    odd = [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 5 + [None]), (304, [float("nan")] * 6), (305, [float("inf")] * 6)]
    table = spark.createDataFrame([(k, x, "c", -1) for k, x in [*rows.items(), *odd]],
                                  "vec_id long, embedding array<double>, nearest string, cluster int").repartition(3)
    bound = (1 << 30) // 6
    expected, centres = clustered({k: [max(-bound, min(bound, math.floor(256 * c))) for c in x] for k, x in rows.items()}, 12, 3)
    assigned, found = centroids.cluster_vectors(table, 12, rounds=3, size=6, seed=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in found.orderBy("cluster").collect()] == centres
    assert assigned.columns == ["vec_id", "embedding", "nearest", "cluster", "distance"]
    assert [x.count() for x in centroids.cluster_vectors(table.limit(0), 12, size=6)] == [0, 0]


def test_nearest_centroid_is_exact_at_any_spread():
    rng = np.random.default_rng(1)
    for width in (2, 300, 1 << 22):
        rows, vectors = (rng.integers(-width, width, (n, 16)) for n in (40, 500))
        vectors[:40] = rows
        away = ((vectors[:, None] - rows) ** 2).sum(axis=2)
        number, distance = centroids.Centroids(rows).nearest(vectors)
        assert (number == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def targets(sizes: dict, weights: dict, most: float) -> dict:
    """Excess of sources above their limit is dealt out again until there is none."""
    held: dict = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held and w > 0}
        left = sum(sizes.values()) - sum(held.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: most * sizes[s] for s, x in shares.items() if x > most * sizes[s]}
        if not above:
            return {s: 0.0 for s in sizes} | held | shares
        held |= above


def test_mix_meets_the_targets_of_its_sources(spark):
    rng = random.Random(8)
    counts = {"big": 900, "mid": 200, "small": 40, "tiny": 3, None: 60, "unweighted": 20, "blank": 4}
    rows = [(f"{s}{k}", "\n".join("w" * rng.randint(1, 4) for _ in range(rng.randint(1, 60))) if s != "blank" else " ", s)
            for s, n in counts.items() for k in range(n)] + [("null", None, "mid"), (None, "é é  x\f", "mid"), (None, None, None)]
    docs = spark.createDataFrame([(*r, "kept", 7) for r in rows], "doc_id string, text string, source string, until string, target int")
    weights = {"big": 1.0, "mid": 2.0, "small": 5.0, "tiny": 5.0, None: 3.0, "blank": 1.0}
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = mixture.mix_sources(docs, given, seed=4)
    assert mixed.columns == ["doc_id", "text", "source", "until", "size", "source_size", "target", "repeats"]
    found = mixed.collect()
    size = {(r[0], r[2]): len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert {(r.doc_id, r.source): r["size"] for r in found} == size and len(found) == len(rows)
    sizes = {s: sum(n for (_, of), n in size.items() if of == s) for s in counts}
    wanted = targets(sizes, weights, 3)
    for s in counts:
        own = [r for r in found if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]} and own[0].target == pytest.approx(wanted[s])
        assert abs(sum(r["size"] * r.repeats for r in own) - wanted[s]) <= 30
        assert max(r.repeats for r in own) - min(r.repeats for r in own) <= 1 and max(r.repeats for r in own) <= 3
    assert {(r.doc_id, r.source, r.repeats) for r in mixture.mix_sources(docs.repartition(7), given, seed=4).collect()} == \
           {(r.doc_id, r.source, r.repeats) for r in found}
    assert mixture.mix_sources(docs.limit(0), given).count() == 0


def test_sources_are_numbered_in_order(spark):
    names = [None, *(f"s{k:03}" for k in range(200)), "é"]
    frame = spark.createDataFrame([(n,) for n in names], "source string").repartition(6)
    numbers = {r.source: r.number for r in mixture.numbered(frame, mixture.F.asc_nulls_last("source")).collect()}
    assert numbers == {n: k for k, n in enumerate([*names[1:], None])}
