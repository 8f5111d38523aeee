"""Removing repeated byte strings with a suffix sort in bounded blocks.

1. Each ``size``-byte string is filed under the least hash of the short
   strings inside it, its anchor. Equal strings have equal anchors, so an
   anchor that occurs once in the corpus rules out all strings filed under it.
2. What remains goes to suffix buckets by anchor, as pieces of text.
3. One bucket at a time is sorted. Long ties are not compared byte by byte:
   the strings at a difference cover of the positions (modulo 21) are ranked
   first, by doubling their length. Any two suffixes then meet at ranked
   positions after a shift of at most 20 bytes, where one comparison settles
   168 bytes. Memory is bounded by the block, not by the corpus.
4. The bytes covered by strings that occur again are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.hashing import Rolling, Texts, mix, slices, sliding_argmin
from shopfloor.llm.repeats import (ANSWERS, Corpus, Keys, groups, pack, pack_places, places_by_part, repeated, rows_batch,
                                   unpack, unpack_places)

#: Every difference modulo 21 is that of two members of this set.
PERIOD, COVER = 21, np.array([0, 1, 4, 14, 16])
#: Length of the strings ranked at the cover's positions: the period, doubled three times.
RANKED = PERIOD * 8
ANCHOR = 41
PIECES = "bucket int, docs binary, runs binary, places binary, counts binary, anchors binary, data binary"


def anchored(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: anchor hash, text, anchor's place, first start, number of starts."""
    hashes = texts.rolling().windows(ANCHOR)
    least = sliding_argmin(hashes, size - ANCHOR + 1)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.maximum(np.diff(texts.offsets) - size + 1, 0))
    count = np.bincount(text, minlength=len(texts.offsets) - 1)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + texts.offsets[text]
    anchor, total = least[start], len(start)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else np.empty(0, np.int64)
    anchor, text, start = anchor[first], text[first], start[first]
    return hashes[anchor], text, anchor - texts.offsets[text], start, np.diff(first, append=total)


def anchor_keys(texts: Texts, size: int) -> Keys:
    keys, text, place, _, _ = anchored(texts, size)
    return keys, text, place


def ranks(names: np.ndarray) -> np.ndarray:
    return np.unique(names, return_inverse=True)[1].astype(np.uint64)


def cover_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the RANKED-byte string at each position of the cover; other positions hold 0."""
    at = np.arange(0, len(data), PERIOD)[:, None] + COVER
    at = at[at < len(data) - RANKED]
    rank = np.zeros(len(data), np.uint64)
    word = np.zeros(len(data), np.uint64)
    for k in range(7):
        word[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    every = np.arange(0, len(data), PERIOD)[:, None] + COVER
    every = every[every < len(data) - PERIOD]
    low, mid, high = (ranks(word[every + k]) for k in (0, 7, 14))
    rank[every] = ranks(ranks(low << np.uint64(32) | mid) << np.uint64(32) | high)
    length = PERIOD
    while length < RANKED:
        every = every[every < len(data) - 2 * length]
        rank[every] = ranks(rank[every] << np.uint64(32) | rank[every + length])
        length *= 2
    kept = np.zeros(len(data), np.uint64)
    kept[at] = rank[at]
    return kept


def repeated_starts(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``size``-byte strings at ``starts`` occur at another of the starts."""
    found = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return found
    data = np.concatenate((data, np.zeros(2 * PERIOD, np.uint8)))
    rank, rolling = cover_ranks(data), Rolling(data.astype(np.uint64) + np.uint64(1))
    ends = rolling.ranges(starts, starts + PERIOD) ^ mix(rolling.ranges(starts + RANKED, starts + size))
    for shift in range(PERIOD):
        met = np.flatnonzero(np.isin((starts + shift) % PERIOD, COVER))
        found[met[repeated(mix(ends[met] + rank[starts[met] + shift]))[1]]] = True
    return found


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def sort_block(pieces: list[bytes], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece, the runs of its starts whose string occurs again within the pieces."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(piece, len(number)) for piece in pieces])
    copies = np.bincount(which) > 1
    length = np.array([len(piece) for piece in number])
    offset, count = np.cumsum(length) - length, length - size + 1
    begin = np.cumsum(count) - count
    starts = np.arange(count.sum()) + np.repeat(offset - begin, count)
    found = repeated_starts(np.frombuffer(b"".join(number), np.uint8), starts, size) | np.repeat(copies, count)
    runs = [runs_of(found[a:a + n]) for a, n in zip(begin.tolist(), count.tolist())]
    return [runs[k] for k in which.tolist()]


def remove_repeated_strings(docs: DataFrame, size: int = 200, block_bytes: int = 3 << 20) -> DataFrame:
    """doc_id, kept (binary), n_bytes, n_removed, n_spans for every row of ``docs`` (doc_id, text).

    ``kept`` is the text in UTF-8 without the bytes of any ``size``-byte
    string that starts at another place too, in any document. It is binary,
    as a cut may fall inside a character. Null texts count as empty, texts
    shorter than ``size`` are kept whole, equal rows are copies of each other.
    """
    if size < RANKED + PERIOD:
        raise ValueError(f"size must be at least {RANKED + PERIOD}")
    corpus = Corpus(docs)
    buckets = corpus.parts * 2

    def pieces(rows: pa.Table, places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Texts around repeated anchors; copies within these rows are settled here and only the first is sent on."""
        chosen = rows.filter(pa.array([doc in places for doc in rows.column("doc").to_pylist()], pa.bool_()))
        for batch in chosen.combine_chunks().to_batches():
            for some in slices(batch, 1):
                texts, doc = Texts(some.column(1)), some.column(2).to_numpy()
                anchor, text, place, start, count = anchored(texts, size)
                ends = np.searchsorted(text, np.arange(len(doc) + 1))
                on = np.concatenate([np.isin(place[a:b], places[d]) for d, a, b in zip(doc.tolist(), ends[:-1], ends[1:])])
                anchor, text, start, count = anchor[on], text[on], start[on], count[on]
                if not len(anchor):
                    continue
                first, known = repeated(texts.rolling().ranges(start, start + count + size - 1))
                owner, place, data = doc[text], start - texts.offsets[text], texts.data.tobytes()
                bucket = (mix(anchor) % np.uint64(buckets)).astype(np.int64)
                out = [(int(bucket[0]), *pack_places(owner[known], place[known]), pack(count[known]), b"", b"")] if len(known) else []
                for b, members in groups(bucket[first]):
                    k = first[members]
                    out.append((b, *pack_places(owner[k], place[k]), pack(count[k]), anchor[k].tobytes(), b"".join(
                        [data[i:j] for i, j in zip(start[k].tolist(), (start[k] + count[k] + size - 1).tolist())])))
                yield rows_batch(out, ["bucket", "docs", "runs", "places", "counts", "anchors", "data"])

    def sort_bucket(sent: pa.Table) -> pa.Table:
        owners, places, edges, anchors, texts = [], [], [], [], []
        for docs_, runs, place, counts, anchor, data in zip(*(sent.column(c).to_pylist() for c in sent.column_names[1:])):
            owner, place = unpack_places(docs_, runs, place)
            counts = unpack(counts)
            if not data:
                owners.append(np.repeat(owner, 2))
                places.append(np.stack((place, place + counts), 1).ravel())
                continue
            ends = np.cumsum(counts + size - 1)
            texts += [data[i:j] for i, j in zip((ends - counts - size + 1).tolist(), ends.tolist())]
            anchors.append(np.frombuffer(anchor, np.uint64))
            edges.append((owner, place))
        if texts:
            owner, place = (np.concatenate(x) for x in zip(*edges))
            anchor = np.concatenate(anchors)
            order = np.argsort(anchor, kind="stable")
            total = np.cumsum([len(texts[k]) for k in order.tolist()])
            whole = np.flatnonzero(np.concatenate((anchor[order][1:] != anchor[order][:-1], [True]))) + 1
            begin = 0
            while begin < len(order):  # blocks end where an anchor ends
                limit = (total[begin - 1] if begin else 0) + block_bytes
                stop = whole[whole > begin]
                stop = int(stop[max(0, np.searchsorted(total[stop - 1], limit, side="right") - 1)])
                block = order[begin:stop]
                for k, (a, b) in zip(block.tolist(), sort_block([texts[k] for k in block.tolist()], size)):
                    if len(a):
                        owners.append(np.full(2 * len(a), owner[k]))
                        places.append(np.stack((a, b), 1).ravel() + place[k])
                begin = stop
        none = [np.empty(0, np.int64)]
        return pa.Table.from_batches([places_by_part(np.concatenate(owners or none), np.concatenate(places or none), corpus_parts)])

    def cut(rows: pa.Table, places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        kept, total, removed, spans = [], [], [], []
        for doc, text in zip(rows.column("doc").to_pylist(), rows.column("text").cast(pa.large_binary())):
            data = text.as_py() or b""
            total.append(len(data))
            runs = places.get(doc)
            if runs is None:
                starts = ends = np.empty(0, np.int64)
            else:
                begin, stop = runs[::2], runs[1::2] + size - 1
                apart = np.flatnonzero(begin[1:] > stop[:-1])
                starts, ends = begin[np.concatenate(([0], apart + 1))], stop[np.concatenate((apart, [len(stop) - 1]))]
            removed.append(int((ends - starts).sum()))
            spans.append(len(starts))
            kept.append(b"".join([data[i:j] for i, j in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])]))
        yield pa.record_batch([rows.column("doc_id").combine_chunks(), pa.array(kept, pa.binary()),
                               *(pa.array(x, pa.int64()) for x in (total, removed, spans))],
                              ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    corpus_parts = corpus.parts
    anchors = corpus.repeated_places(lambda texts: anchor_keys(texts, size))
    again = corpus.apply(anchors, pieces, PIECES).groupBy("bucket").applyInArrow(sort_bucket, ANSWERS)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return corpus.apply(again, cut, schema)


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 200 bytes that stand elsewhere too are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (remove_repeated_strings(docs, size=200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
