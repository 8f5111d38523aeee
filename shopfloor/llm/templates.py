"""Benchmark decontamination by templates.

Numbers, names and units are replaced by typed placeholders, and the windows
of the resulting templates are joined by hash with those of the benchmark. A
document holds an item when it has most of the item's windows and its values
fit the item's slots one to one: the same number or name must always have
become the same other one. That finds questions whose parameters were changed,
beside plain copies. Each occurrence is judged by itself, as a document may hold
several variants of one question.

Windows are also hashed with their names left as words, and with all words left.
Texts in capitals, where names can't be told from other words, and windows made
mostly of placeholders, which say too little as templates, thus meet by wording.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.hashing import Rolling, Texts, slices
from shopfloor.session import shared_dir

#: Words that count as units of measurement.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces ml l litre litres liter "
         "liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years dollar dollars "
         "euro euros cent cents percent degree degrees").split()
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
NUMBER, NAME, UNIT = (np.uint64(k) for k in (0x1111111111111111, 0x2222222222222222, 0x3333333333333333))
#: Windows of the benchmark sent to the executors at a time: 8 bytes each.
BLOCK = 1 << 22
#: What a window belongs to, by the words its place is shifted against the item: windows shifted alike, those within
#: half a band of each other (names of more or fewer words shift what follows), and all of the document.
OCCURRENCES = """explode(array(array(0, place - at), array(1, place - at - pmod(place - at, 16)),
    array(2, place - at - pmod(place - at + 8, 16)), array(3, 0)))"""
#: ``templated``: the window at this place is not mostly placeholders.
WINDOWS = "id {id}, place int, hash long, slots array<string>, templated boolean"

_KEPT = np.ones(256, bool)
_KEPT[list(PUNCTUATION)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS, _DIGIT, _UPPER = (np.zeros(256, bool) for _ in range(3))
_ENDS[list(b".!?\n")] = True
_DIGIT[48:58] = True
_UPPER[65:91] = True


class Templates:
    """Words of some texts without punctuation, and the template words they become in each rendering."""

    def __init__(self, texts: Texts):
        self.original = texts.data
        place = np.flatnonzero(_KEPT[texts.data])
        plain = Texts.__new__(Texts)
        plain.data, plain.offsets = _LOWER[texts.data[place]], np.searchsorted(place, texts.offsets)
        starts, ends, self.first = plain.words()
        self.start, self.end = place[starts], place[ends - 1] + 1
        hashes = plain.rolling().ranges(starts, ends)
        digits = np.concatenate(([0], np.cumsum(_DIGIT[plain.data])))
        breaks = np.concatenate(([0], np.cumsum(_ENDS[texts.data])))
        opens = np.ones(len(starts), bool)  # at the start of a sentence any word is capitalised
        opens[1:] = breaks[self.start[1:]] > breaks[self.end[:-1]]
        opens[self.first[:-1][self.first[:-1] < len(opens)]] = True
        number, unit = digits[ends] > digits[starts], np.isin(hashes, unit_hashes())
        typed = np.where(number, NUMBER, np.where(unit, UNIT, hashes))
        name = _UPPER[texts.data[self.start]] & ~opens & ~number & ~unit
        #: Placeholders and words: with all placeholders, without those of names, and without any.
        self.renderings = [(number | unit | name, np.where(name, NAME, typed)), (number | unit, typed), (np.zeros(len(name), bool), hashes)]

    def windows(self, size: int) -> tuple[np.ndarray, ...]:
        """Hash, text, first word, rendering and ``templated`` of each window within a text.

        Left out are renderings that are mostly placeholders or don't differ from the one before.
        """
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        count = max(len(text) - size + 1, 0)
        inside = text[:count] == text[len(text) - count:]
        found, before, templated = [], np.full(count, size + 1), None
        for k, (slot, words) in enumerate(self.renderings):
            total = np.concatenate(([0], np.cumsum(slot)))
            slots = total[len(total) - count:] - total[:count]
            if templated is None:
                templated = 2 * slots <= size
            at = np.flatnonzero(inside & (2 * slots <= size) & (slots < before))
            found.append((Rolling(words).windows(size)[at], text[at], at, np.full(len(at), k), templated[at]))
            before = slots
        return tuple(np.concatenate(x) for x in zip(*found))

    def values(self, start: int, size: int, rendering: int) -> list[str | None]:
        """The words behind the placeholders of a window, A-Z in lower case; None for its other words."""
        slot = self.renderings[rendering][0]
        return [self.original[self.start[k]:self.end[k]].tobytes().lower().decode(errors="replace") if slot[k] else None
                for k in range(start, start + size)]


def unit_hashes() -> np.ndarray:
    units = Texts(pa.array(UNITS))
    return units.rolling().ranges(units.offsets[:-1], units.offsets[1:])


def windows_of(size: int, wanted=None):
    """(id, text) batches → ``WINDOWS``; only windows whose hash is in the sorted array ``wanted``, if given."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, 1):
                templates = Templates(Texts(some.column(1)))
                found = templates.windows(size)
                if wanted is not None:
                    near = np.minimum(np.searchsorted(wanted.value, found[0]), len(wanted.value) - 1)
                    hit = np.flatnonzero(wanted.value[near] == found[0])
                    found = [x[hit] for x in found]
                hashes, text, at, rendering, templated = found
                yield pa.record_batch([some.column(0).take(pa.array(text)), pa.array((at - templates.first[text]).astype(np.int32)),
                                       pa.array(hashes.view(np.int64)),
                                       pa.array([templates.values(k, size, r) for k, r in zip(at.tolist(), rendering.tolist())],
                                                pa.list_(pa.string())), pa.array(templated)],
                                      ["id", "place", "hash", "slots", "templated"])
    return find


def weigh(items: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """The windows of all items with their weights, and the weight of each item as a whole and of its templates.

    A window weighs the less the more items hold it, so that shared wording
    tells little. Without its ``telling`` windows no document reaches ``share``.
    """
    held = items.groupBy("hash").agg(F.countDistinct("item_id").alias("held"))
    at = Window.partitionBy("item_id", "at")
    windows = items.withColumnRenamed("place", "at").join(held, "hash").withColumn("weight", 1 / F.max("held").over(at)).checkpoint()
    places = windows.select("item_id", "at", "templated", "weight").distinct()
    template = F.when(F.col("templated"), F.col("weight")).otherwise(0.0)
    totals = places.groupBy("item_id").agg(F.sum("weight").alias("whole"), F.sum(template).alias("templates"))
    rising = Window.partitionBy("item_id").orderBy("weight", "at")
    least = share - 1e-6  # sums of weights may be rounded
    telling = (places.join(totals, "item_id")
                     .withColumn("telling", (F.sum("weight").over(rising) >= least * F.col("whole"))
                                 | F.col("templated") & (F.sum(template).over(rising) >= least * F.col("templates")))
                     .select("item_id", "at", "telling"))
    return windows.join(telling, ["item_id", "at"]), totals


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 6, share: float = 0.5, fit: float = 0.8) -> DataFrame:
    """doc_id, item_id, window_share, slot_fit: the items of ``benchmark`` (item_id, text) that ``docs`` (doc_id, text) hold.

    ``window_share`` is the part of the item's windows found in its best
    occurrence, of all or of those not mostly placeholders, whichever is more.
    Windows that several items hold count less, so an instruction that many
    questions share makes no hit;
    ``slot_fit`` is the part of its slots whose values map one to one there.
    Null and blank texts hold nothing and are held by nothing, nor are items
    shorter than a window. Repeated rows give one result row; rows without an
    id are passed over.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    id_type, item_type = (frame.schema[c].dataType.simpleString() for frame, c in ((docs, "doc_id"), (benchmark, "item_id")))
    items = (benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct()
                      .mapInArrow(windows_of(size), WINDOWS.format(id=item_type)).withColumnsRenamed({"id": "item_id", "slots": "asked"}))
    blocks = items.count() // BLOCK + 1
    hits = None
    for block in range(blocks):  # one, unless the benchmark has millions of windows
        hashes = items.where(F.pmod("hash", F.lit(blocks)) == block).select("hash").distinct().toArrow()["hash"].to_numpy()
        if len(hashes):
            wanted = spark.sparkContext.broadcast(np.sort(hashes.view(np.uint64)))
            found = (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
                         .mapInArrow(windows_of(size, wanted), WINDOWS.format(id=id_type)).withColumnRenamed("id", "doc_id").drop("templated"))
            hits = found if hits is None else hits.union(found)
    if hits is None:
        return spark.createDataFrame([], f"doc_id {id_type}, item_id {item_type}, window_share double, slot_fit double")
    hits, (windows, totals) = hits.checkpoint(), weigh(items, share)
    likely = hits.join(windows.where("telling"), "hash").select("doc_id", "item_id").distinct()
    met = likely.join(hits, "doc_id").join(windows, ["item_id", "hash"])
    found = met.withColumn("occurrence", F.expr(OCCURRENCES)).groupBy("doc_id", "item_id", "occurrence").agg(
        F.collect_set(F.struct("at", "weight", "templated")).alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked", "slots")))).alias("pairs"))
    pairs = F.filter("pairs", lambda p: p["asked"].isNotNull())
    sides = [F.size(F.array_distinct(pairs[c])) for c in ("asked", "slots")]
    part = "aggregate({}, 0D, (sum, place) -> sum + place.weight) / {}"
    return (found.join(totals, "item_id")
                 .select("doc_id", "item_id", F.round(F.greatest(F.expr(part.format("matched", "whole")), F.expr(
                             part.format("filter(matched, place -> place.templated)", "nullif(templates, 0)"))), 6).alias("window_share"),
                         F.when(F.size(pairs) == 0, 1.0).otherwise(F.least(*sides) / F.size(pairs)).alias("slot_fit"))
                 .where((F.col("window_share") >= share) & (F.col("slot_fit") >= fit))
                 .groupBy("doc_id", "item_id").agg(F.max(F.struct("window_share", "slot_fit")).alias("best"))
                 .select("doc_id", "item_id", "best.*"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, copied or with other numbers and names."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
