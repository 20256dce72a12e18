"""Byte-level BPE encoding with the tokenizers library, fast enough for whole corpora.

The tokenizer first splits a text by a pattern, and encodes the parts on their own.  So a text is cut
at places where that pattern always ends a part; every distinct part is encoded once a worker, and
numpy joins the ids of the parts.  The ids equal those of the whole text.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np

from hallscope.llm.hashing import slice_hashes

KEPT_PARTS = 2_000_000   # encoded parts that a worker keeps, about 80 MB
LONG_PART = 64         # bytes; longer parts get a cryptographic hash

_LETTER, _DIGIT, _SPACE, _ASCII = (np.zeros(256, dtype=bool) for _ in range(4))
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_DIGIT[0x30:0x3A] = True
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ASCII[:0x80] = True
_CODES = np.random.default_rng(20250117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, that of more than one byte included."""
    white = _SPACE[data]
    two = np.flatnonzero(data[:-1] == 0xC2)
    two = two[np.isin(data[two + 1], [0x85, 0xA0])]
    white[two] = white[two + 1] = True
    three = np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    value = data[three].astype(np.int32) << 16 | data[three + 1].astype(np.int32) << 8 | data[three + 2]
    three = three[np.isin(value, [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])]
    white[three] = white[three + 1] = white[three + 2] = True
    return white


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of all texts of a step start.

    A part ends before white space that follows something else, and before a single space that something
    else follows; after letters or digits that another ASCII character follows; and after one white space
    character other than a space.
    """
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    white = _white(data)
    cut = np.zeros(len(data), dtype=bool)
    before, now = data[:-1], data[1:]
    cut[1:] = _SPACE[now] & ~white[:-1]
    follows = np.append(~white[1:], False)
    follows[begin[begin > 0] - 1] = False        # a text's last byte
    cut |= (data == 0x20) & follows
    cut[1:] |= _ASCII[now] & ((_LETTER[before] & ~_LETTER[now]) | (_DIGIT[before] & ~_DIGIT[now]))
    lone = _SPACE[data] & (data != 0x20)
    first = np.zeros(len(data), dtype=bool)
    first[begin] = True
    lone[1:] &= first[1:] | ~white[:-1]
    cut[1:] |= lone[:-1] & ~white[1:]
    return np.flatnonzero(cut | first)


class PartEncoder:
    """Encodes the parts of texts, every distinct part once while at most ``kept`` of them are known."""

    def __init__(self, kept: int = KEPT_PARTS):
        self._kept = kept
        # Known parts by rising hash, with the place and the number of their ids.
        self._hashes, self._places, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _new_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given parts, one part after the other, and the number of each part's ids."""
        raise NotImplementedError

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts of a step, and where each part's ids start and the last end."""
        hashes = slice_hashes(data, starts, ends, _CODES)
        for i in np.flatnonzero(ends - starts > LONG_PART).tolist():
            hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest())
        order = np.argsort(hashes)
        change = np.ones(len(order), dtype=bool)
        change[1:] = hashes[order[1:]] != hashes[order[:-1]]
        one = order[change]
        distinct = hashes[one]

        known, places, sizes, ids = self._hashes, self._places, self._sizes, self._ids
        at = np.searchsorted(known, distinct)
        new = np.append(known, np.uint64(0))[at] != distinct
        new |= at == len(known)
        if new.any():
            more, n = self._new_ids(data, starts[one[new]], ends[one[new]])
            places = np.insert(places, at[new], len(ids) + np.cumsum(n) - n)
            sizes, known, ids = np.insert(sizes, at[new], n), np.insert(known, at[new], distinct[new]), np.concatenate([ids, more])
            if len(known) <= self._kept:
                self._hashes, self._places, self._sizes, self._ids = known, places, sizes, ids
            at = np.searchsorted(known, distinct)

        part = np.empty(len(order), dtype=np.int64)
        part[order] = at[np.cumsum(change) - 1]
        count = sizes[part]
        stops = np.cumsum(count)
        every = ids[np.repeat(places[part] - (stops - count), count) + np.arange(stops[-1] if len(stops) else 0)]
        return every, np.concatenate([[0], stops])


class Encoder(PartEncoder):
    """Encodes texts to ids without special tokens; their strings in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs one task a core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True

    def _new_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [data[s:e].tobytes().decode() for s, e in zip(starts.tolist(), ends.tolist())]
        ids, sizes = [], []
        for i in range(0, len(parts), 4096):
            for found in self._tokenizer.encode_batch_fast(parts[i:i + 4096], add_special_tokens=False):
                own = found.ids
                ids += own
                sizes.append(len(own))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a step, each ended by ``end_id``, and where each text's ids start and the last end."""
        starts = part_starts(data, offsets)
        every, first = self.encode_parts(data, starts, np.append(starts[1:], len(data)))
        bounds = first[np.searchsorted(starts, offsets)]
        return np.insert(every, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(tokenizer_file)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
