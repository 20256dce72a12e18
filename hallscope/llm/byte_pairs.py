"""Byte-pair encoding and decoding of whole corpora.

Spark splits the texts by the vocabulary's pattern.  A worker encodes every distinct word once: numpy folds
all new words of a step together, and joins in each of them every place of its lowest-ranked pair at once,
until no pair has a rank.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.hashing import STEP_BYTES
from hallscope.llm.tokens import KEPT_PARTS, PartEncoder, tokenizer_path
from hallscope.sources.tables import read_table

# How texts are split before ranks apply; (?U) makes \s stand for all white space of Unicode.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 256          # bytes; longer words are folded on their own
_NONE = np.iinfo(np.int32).max


def last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """The two tokens whose merge gives ``piece`` when its own bytes are folded."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[piece]:
            raise ValueError(f"no merges lead to the piece {piece!r}")
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def displaced_rows(merges: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay the rows of a sparse table (left, right, merged) into one array without collisions.

    Returns ``shift`` by left, and ``owner`` and ``merged`` by ``shift[left] + right``; a slot
    belongs to the pair only if its owner is ``left``.
    """
    table = np.array(merges, dtype=np.int64).reshape(-1, 3)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    lefts, first = np.unique(table[:, 0], return_index=True)
    rows = sorted(np.split(table, first[1:]), key=len, reverse=True) if len(table) else []
    top = int(table.max(initial=255)) + 1
    space = 4 * len(table) + 256
    shift = np.zeros(top, np.int32)
    owner, merged = np.full((2, space + top + 512), -1, np.int32)
    start = 0
    for row in rows:
        left, rights = row[0, 0], row[:, 1]
        while True:      # try 256 shifts at a time, from where the last row went
            fits = (owner[np.arange(start, start + 256)[:, None] + rights] < 0).all(axis=1)
            if fits.any():
                break
            start = start + 256 if start + 256 < space else 0
        start += int(fits.argmax())
        shift[left] = start
        owner[start + rights], merged[start + rights] = left, row[:, 2]
        start = start if start < space else 0
    return shift, owner, merged


def slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given slices of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs(PartEncoder):
    """Encodes words by a file of ranks: a base64 piece and its rank a line."""

    def __init__(self, ranks_file: str, kept: int = KEPT_PARTS):
        super().__init__(kept)
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
        self._shift, self._owner, self._merged = displaced_rows(
            [(*last_merge(piece, ranks), rank) for piece, rank in ranks.items() if len(piece) > 1])
        self._bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self._pieces = np.frombuffer(b"".join(pieces), np.uint8)
        self._piece_sizes = np.array([len(piece) for piece in pieces])
        self._piece_starts = np.cumsum(self._piece_sizes) - self._piece_sizes

    def _fold(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fold all words together; ``sizes`` are their numbers of tokens before and, in the result, after it."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        done = []
        while len(tokens):
            pair = np.full(len(tokens), _NONE, np.int32)       # what each token and the next one give
            slot = self._shift[tokens[:-1]] + tokens[1:]
            known = (self._owner[slot] == tokens[:-1]) & (word[1:] == word[:-1])
            pair[:-1][known] = self._merged[slot[known]]
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(pair, starts), np.diff(np.append(starts, len(tokens))))
            more = lowest != _NONE
            done.append((word[~more], tokens[~more]))
            joined = more & (pair == lowest)
            follows = np.append(False, joined[1:] & joined[:-1])
            if follows.any():      # places such as those in "aaaa" overlap: join every second one, from the left
                at = np.arange(len(tokens))
                joined &= (at - np.maximum.accumulate(np.where(follows, 0, at))) % 2 == 0
            left = more
            left[1:] &= ~joined[:-1]
            tokens, word = np.where(joined, pair, tokens)[left], word[left]
        words, folded = (np.concatenate(x) for x in zip(*done))
        return folded[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))

    def _fold_long(self, tokens: list[int]) -> list[int]:
        """Fold one word, in a time that hardly grows faster than its length."""
        size = len(tokens)
        after, before, heap = list(range(1, size + 1)), list(range(-1, size - 1)), []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                left, right = tokens[at], tokens[after[at]]
                slot = self._shift[left] + right
                if self._owner[slot] == left:
                    heappush(heap, (int(self._merged[slot]), at, left, right))

        for at in range(size):
            offer(at)
        while heap:
            merged, at, left, right = heappop(heap)
            gone = after[at]
            if tokens[at] != left or gone == size or tokens[gone] != right:
                continue           # one of the two was joined with another token before
            tokens[at], tokens[gone], after[at] = merged, -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [token for token in tokens if token >= 0]

    def _new_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        long = sizes > LONG_WORD
        counts = np.zeros(len(sizes), np.int64)
        short_ids = np.zeros(0, np.int32)
        if not long.all():
            short_ids, counts[~long] = self._fold(self._bytes[slices(data, starts[~long], sizes[~long])], sizes[~long])
        if not long.any():
            return short_ids.astype(np.uint32), counts
        folded = [self._fold_long(self._bytes[data[s:e]].tolist()) for s, e in zip(starts[long].tolist(), ends[long].tolist())]
        counts[long] = [len(ids) for ids in folded]
        ids = np.empty(counts.sum(), np.uint32)
        of_long = np.repeat(long, counts)
        ids[of_long], ids[~of_long] = np.concatenate(folded), short_ids
        return ids, counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where those of each id start and the last end."""
        sizes = self._piece_sizes[ids]
        return slices(self._pieces, self._piece_starts[ids], sizes), np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=2)
def byte_pairs(ranks_file: str, kept: int) -> BytePairs:
    """This worker's encoder for a file of ranks."""
    return BytePairs(ranks_file, kept)


def word_steps(texts: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a column of split texts into steps: (first row, bytes, offsets of the words, first word of each row and the end).

    A text longer than a step makes a step of its own.
    """
    words = texts.values.cast(pa.large_string())
    rows = texts.offsets.to_numpy().astype(np.int64)
    if not len(words):
        yield 0, np.zeros(0, np.uint8), np.zeros(1, np.int64), rows
        return
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data, ends = np.frombuffer(data, np.uint8), offsets[rows]
    row = 0
    while row < len(texts):
        last = min(len(texts), max(row + 1, int(np.searchsorted(ends, ends[row] + STEP_BYTES, "right")) - 1))
        yield (row, data[ends[row]:ends[last]], offsets[rows[row]:rows[last] + 1] - ends[row], rows[row:last + 1] - rows[row])
        row = last


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values)])


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 common_words: int = KEPT_PARTS) -> DataFrame:
    """Encode whole texts and decode their ids again: ``id_col, ids, decoded``, both binary.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes they stand for.
    A null or empty text has no ids.  Special tokens in a text are ordinary text.  Every row is kept.
    A worker keeps the ids of up to ``common_words`` distinct words, those that it meets first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_file, common_words)
        for batch in batches:
            for row, data, offsets, first in word_steps(batch.column(1)):
                ids, places = pairs.encode_parts(data, offsets[:-1], offsets[1:])
                decoded, ends = pairs.decode(ids)
                bounds = places[first]
                yield pa.record_batch([batch.column(0).slice(row, len(first) - 1), _binaries(ids.astype("<u4", copy=False), 4 * bounds),
                                       _binaries(decoded, ends[bounds])], names=["id", "ids", "decoded"])

    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    return docs.select(id_col, words.alias("words")).mapInArrow(
        encode, f"id {docs.schema[id_col].dataType.simpleString()}, ids binary, decoded binary").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of the ids of all documents, and the checksum of the decoded bytes."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
