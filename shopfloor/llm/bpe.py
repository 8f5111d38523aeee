"""Exact BPE encoding and decoding of whole texts, with the work split at safe places.

The tokenizers used here drop white space and never join text across it, so
ASCII white space is a safe cut: each distinct word of a task is encoded once
and texts are put together from their words. A word may still be long, as
unsplit text is: such a word is encoded in pieces, which are joined two by two
up a tree. At each join a growing window around the cut is encoded again until
it shares a whole token with either side. Every pair of neighbouring tokens
then stands in one of the three encodings, and a token sequence whose
neighbours are all valid is the encoding of the text, so the result is exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.hashing import slices

#: (id, first character, end character) of each token.
Tokens = list[tuple[int, int, int]]
LEAF = 2048


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer whose encoding can be put together from words; by default that in TOKENIZER_DIR."""
    definition = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None or tokenizer.encode("a \t\n b", add_special_tokens=False).ids != [
            i for word in "ab" for i in tokenizer.encode(word, add_special_tokens=False).ids]:
        raise ValueError("this tokenizer keeps white space or has a decoder: its words can't be coded on their own")
    return definition


def pieces_of(tokenizer: Tokenizer, text: str, cuts: list[tuple[int, int]]) -> list[Tokens]:
    found = tokenizer.encode_batch([text[a:b] for a, b in cuts], add_special_tokens=False)
    return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets)] for x, (a, _) in zip(found, cuts)]


def shared(left: Tokens, right: Tokens, last: bool) -> tuple[int, int] | None:
    """Indices of the first (or last) token that both hold at the same place, with a clean cut before it.

    The final token of ``left`` does not count: the end of its text shaped it.
    """
    at = {token: k for k, token in enumerate(right) if k == 0 or right[k - 1][2] <= token[1]}
    order = range(len(left) - 1)
    for k in reversed(order) if last else order:
        if left[k] in at and (k == 0 or left[k - 1][2] <= left[k][1]):
            return k, at[left[k]]
    return None


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, begin: int, cut: int, end: int) -> Tokens:
    """The tokens of text[begin:end] from those of text[begin:cut] and text[cut:end]."""
    width = 32
    while True:
        a, b = cut - width, cut + width
        if a <= begin and b >= end:
            return pieces_of(tokenizer, text, [(begin, end)])[0]
        start = max((s for _, s, _ in left if s <= a), default=begin)
        window = pieces_of(tokenizer, text, [(start, min(b, end))])[0]
        into = (0, 0) if start == begin else shared(left, window, last=False)
        out = (len(window), len(right)) if b >= end else shared(window, right, last=True)
        if into and out and into[1] <= out[0]:
            return left[:into[0]] + window[into[1]:out[0]] + right[out[1]:]
        width *= 2


def encode_long(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Token ids of a long text without white space: leaves in parallel, then joins up the tree."""
    cuts = [(a, min(a + leaf, len(text))) for a in range(0, len(text), leaf)]
    nodes = list(zip(cuts, pieces_of(tokenizer, text, cuts)))
    while len(nodes) > 1:
        above = [((a, c), join(tokenizer, text, left, right, a, b, c))
                 for ((a, b), left), ((_, c), right) in zip(nodes[::2], nodes[1::2])]
        nodes = above + nodes[len(above) * 2:]
    return [token for token, _, _ in nodes[0][1]] if nodes else []


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[list[int]]:
    """Token ids of each word."""
    # Spark gives every core a task: threads of the library's own would only add to the work
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts = [word.decode() for word in words]
    found = [encode_long(tokenizer, text) if len(text) > LEAF else None for text in texts]
    short = iter(tokenizer.encode_batch_fast([t for t, f in zip(texts, found) if f is None], add_special_tokens=False))
    return [next(short).ids if f is None else f for f in found]


class WordCoder:
    """Encodes texts word by word and remembers the words, up to a fixed number."""

    def __init__(self, definition: str, most: int = 300_000):
        self.tokenizer, self.most = load_tokenizer(definition), most
        names = {number: token for token, number in self.tokenizer.get_vocab().items()}
        self.name = names.__getitem__
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.decoded: list[str] = []
        self.starts, self.sizes, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def learn(self, words: list[bytes]) -> None:
        found = encode_words(self.tokenizer, words)
        sizes = np.array([len(f) for f in found], np.int64)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, np.array([i for f in found for i in f], np.int64)))
        self.decoded += [" ".join(map(self.name, f)) for f in found]
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def words(self, texts: list[bytes | None]) -> list[list[int]]:
        """The numbers of the words of each text."""
        if len(self.number) > self.most:
            self.forget()
        split = [(text or b"").split() for text in texts]
        new = list(set().union(*split).difference(self.number))
        if new:
            self.learn(new)
        get = self.number.__getitem__
        return [list(map(get, words)) for words in split]

    def tokens(self, words: list[int]) -> np.ndarray:
        words = np.array(words, np.int64)
        sizes = self.sizes[words]
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes)]


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All columns of ``docs`` but the text, then ids (array<int>) and decoded for every row.

    ``ids`` are those the library gives for the whole text without added
    special tokens, ``decoded`` what it makes of them. Null and blank texts
    have no ids and decode to an empty text. Columns of ``docs`` that are
    called ids or decoded are replaced.
    """
    definition = read_definition(tokenizer)
    kept = [c for c in docs.columns if c not in ("text", "ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(definition)
        for batch in batches:
            for some in slices(batch, batch.num_columns - 1, 1 << 20):
                words = coder.words(some.columns[-1].cast(pa.large_binary()).to_pylist())
                sizes = [int(coder.sizes[w].sum()) if w else 0 for w in words]
                ids = coder.tokens([k for w in words for k in w]).astype(np.int32)
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                decoded = [" ".join(filter(None, map(coder.decoded.__getitem__, w))) for w in words]
                yield pa.record_batch([*some.columns[:-1], pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.string())],
                                      [*kept, "ids", "decoded"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(encode, f"{fields}, ids array<int>, decoded string")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    found = encode_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
