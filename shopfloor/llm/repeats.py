"""Finding keys that occur more than once among billions, and where.

Every part of the input sends its 64-bit keys to buckets, packed as binary
columns, together with the places they stand at. A bucket sorts its keys and
sends back the places of those that occur again. Bucket and answer sizes are
derived from the size of the input, so a task holds a few tens of MB however
large the corpus is. Copies within one part answer each other on the spot and
only the first is sent, so a text copied into a third of all documents loads
its buckets with one key a part, not one key a copy.

A row's identity is a hash of its id and its text. Rows without an id, rows
that share an id and rows that are equal in full are thus all documents of
their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.hashing import Texts, slices

#: Keys of some texts, the number of the text each belongs to, and its place there; in the order of the texts.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray]

ASKED = "bucket int, docs binary, runs binary, places binary, keys binary"
ANSWERS = "part int, docs binary, runs binary, places binary"


def pack(numbers: np.ndarray) -> bytes:
    """Byte planes of 32-bit numbers: small numbers leave planes of zeros, which any codec removes."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def pack_places(doc: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(document, place) pairs that lie together by document, with ascending places in each."""
    first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))) if len(doc) else np.empty(0, np.int64)
    steps = np.diff(place, prepend=0)
    steps[first] = place[first]
    return doc[first].tobytes(), pack(np.diff(first, append=len(doc))), pack(steps)


def unpack_places(docs: bytes, runs: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    runs, steps = unpack(runs), unpack(places)
    total = np.cumsum(steps)
    first = np.cumsum(runs) - runs
    return np.repeat(np.frombuffer(docs, np.int64), runs), total - np.repeat((total - steps)[first], runs)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first of each key, and of every key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    lone = new.copy()
    lone[:-1] &= new[1:]
    return np.sort(order[new]), np.sort(order[~lone])


def groups(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each number that occurs, with the indices it has; the cost doesn't depend on how many numbers there could be."""
    order = np.argsort(numbers, kind="stable")
    begin = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(order)]):
        yield int(numbers[order[a]]), order[a:b]


class Corpus:
    """Documents with an identity per row, and the sizes that the steps over them need."""

    def __init__(self, docs: DataFrame, bucket_bytes: int = 16 << 20, part_bytes: int = 8 << 20):
        total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.buckets = int(total // bucket_bytes + 1)
        self.parts = int(total // part_bytes + 1)
        self.rows = docs.select("doc_id", "text").withColumn("doc", F.xxhash64("doc_id", "text"))

    def repeated_places(self, keys_of: Callable[[Texts], Keys]) -> DataFrame:
        """Places whose key stands at another place too, grouped by part of the corpus (``ANSWERS``)."""
        buckets, parts = self.buckets, self.parts

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in slices(batch, 1):
                    keys, text, place = keys_of(Texts(some.column(1)))
                    if not len(keys):
                        continue
                    doc = some.column(0).to_numpy()[text]
                    first, known = repeated(keys)
                    rows = [(int(keys[0] % np.uint64(buckets)), *pack_places(doc[known], place[known]), b"")] if len(known) else []
                    bucket = (keys[first] % np.uint64(buckets)).astype(np.int64)
                    for b, members in groups(bucket):
                        chosen = first[members]
                        rows.append((b, *pack_places(doc[chosen], place[chosen]), keys[chosen].tobytes()))
                    yield rows_batch(rows, ["bucket", "docs", "runs", "places", "keys"])

        def answer(asked: pa.Table) -> pa.Table:
            doc, place, keys = [], [], []
            for docs, runs, places, sent in zip(*(asked.column(c).to_pylist() for c in ("docs", "runs", "places", "keys"))):
                d, p = unpack_places(docs, runs, places)
                doc.append(d)
                place.append(p)
                keys.append(np.frombuffer(sent, np.uint64))
            sent = np.concatenate([np.full(len(d), bool(len(k))) for d, k in zip(doc, keys)])
            doc, place, keys = np.concatenate(doc), np.concatenate(place), np.concatenate(keys)
            again = np.concatenate((np.flatnonzero(sent)[repeated(keys)[1]], np.flatnonzero(~sent)))
            return pa.Table.from_batches([places_by_part(doc[again], place[again], parts)])

        return (self.rows.select("doc", "text").mapInArrow(ask, ASKED)
                    .groupBy("bucket").applyInArrow(answer, ANSWERS))

    def apply(self, answers: DataFrame, work: Callable[[pa.Table, dict[int, np.ndarray]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
        """Bring the answers to the texts: ``work`` gets rows (doc_id, text, doc) and, by doc, the places, ascending."""
        def bring(rows: pa.Table, found: pa.Table) -> pa.Table:
            parts = [unpack_places(*x) for x in zip(*(found.column(c).to_pylist() for c in ("docs", "runs", "places")))]
            places: dict[int, np.ndarray] = {}
            if parts:
                doc, place = (np.concatenate(x) for x in zip(*parts))
                order = np.lexsort((place, doc))
                doc, place = doc[order], place[order]
                first = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
                places = dict(zip(doc[first].tolist(), np.split(place, first[1:])))
            return pa.Table.from_batches(list(work(rows, places)))

        part = F.pmod(F.col("doc"), F.lit(self.parts)).cast("int")
        return (self.rows.withColumn("part", part).groupBy("part")
                    .cogroup(answers.groupBy("part")).applyInArrow(bring, schema))


def rows_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of one int32 and then binary columns."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def places_by_part(doc: np.ndarray, place: np.ndarray, parts: int) -> pa.RecordBatch:
    """Places as one row for each part of the corpus that holds some of their documents."""
    part = np.mod(doc, parts)
    order = np.lexsort((place, doc, part))
    doc, place, part = doc[order], place[order], part[order]
    ends = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else []
    return rows_batch([(int(part[a]), *pack_places(doc[a:b], place[a:b])) for a, b in zip(ends[:-1], ends[1:])],
                      ["part", "docs", "runs", "places"])
