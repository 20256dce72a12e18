"""Packing of token pieces into sequences of a fixed length, with as few sequences as possible.

Pieces are dealt by hash into groups of a bounded size.  Each group is packed best-fit, longest
piece first, and then improved by local search: the emptiest sequence gives pieces to others, by
moving one, or by exchanging one or two of its pieces for a shorter one, so that the fuller
sequence becomes fuller still, until the emptiest is empty or nothing fits.  The sequences that
stay underfull are taken apart and packed again together, in fewer groups each round.  Where lengths
do not combine well, at least the fuller half of a group's sequences stays as it is, so that the rest
always shrinks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.hashing import text_steps
from hallscope.llm.tokens import encoder, tokenizer_path
from hallscope.session import materialize
from hallscope.sources.tables import read_table, spread

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 2048
GROUP_SEQUENCES = 16   # tokens of so many full sequences are in a group at least, also where pieces are tiny
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Only the first piece of a cut text is shorter.  Returns ``id_col, piece, start, length, ids_crc32``;
    a null or empty text is one piece with the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(1)):
                every, ends = encoder(tokenizer_file).encode(data, offsets, end_id)
                every, out = every.astype("<u4", copy=False), []
                for i, (first, last) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                    start, n = 0, last - first
                    for piece, stop in enumerate(range(n % capacity or capacity, n + 1, capacity)):
                        out.append((row + i, piece, start, stop - start, zlib.crc32(every[first + start:first + stop])))
                        start = stop
                rows, *rest = (pa.array(x, pa.int64()) for x in zip(*out))
                yield pa.record_batch([batch.column(0).take(rows), rest[0].cast(pa.int32()), *rest[1:]],
                                      names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of every piece; ``lengths`` are between 1 and ``capacity``."""
    place = np.empty(len(lengths), dtype=np.int64)
    room: list[tuple[int, int]] = []     # (free tokens, sequence), sorted
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(free)
            free.append(0)
        place[i], free[k] = k, left - n
        if left > n:
            insort(room, (left - n, k))
    return _improve(lengths, place, np.array(free, dtype=np.int64), capacity)


def _improve(lengths: np.ndarray, place: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange pieces between underfull sequences while that increases the sum of squared fills.

    Stops when no exchange is left, or when the other sequences have too little room to
    empty even the emptiest.
    """
    def step(giver: int) -> bool:
        own = np.flatnonzero(place == giver)
        own = own[np.argsort(-lengths[own])]
        room = np.where(free <= free[giver], free, 0)   # fuller sequences become fuller still
        room[giver] = 0
        fits = own[lengths[own] <= room.max()]
        if len(fits):   # the longest piece that fits goes where the least room is left
            out, back = [fits[0]], None
            taker = int(np.argmin(np.where(room >= lengths[fits[0]], room, capacity + 1)))
        else:
            others = np.flatnonzero(room[place] > 0)
            if not len(others):
                return False
            # Every length, and every sum of two, that the giver can part with; equal lengths serve alike.
            _, at, count = np.unique(lengths[own], return_index=True, return_counts=True)
            two = own[np.sort(np.concatenate([at, at[count > 1] + 1]))]
            a, b = np.triu_indices(len(two))
            offer = np.where(a == b, lengths[two[a]], lengths[two[a]] + lengths[two[b]])
            order = np.argsort(offer, kind="stable")
            most = np.searchsorted(offer[order], lengths[others] + room[place[others]], "right") - 1
            gain = np.where(most >= 0, offer[order[most]] - lengths[others], 0)
            best = int(np.argmax(gain))
            if gain[best] <= 0:
                return False
            chosen, back = order[most[best]], others[best]
            out = [two[a[chosen]]] if a[chosen] == b[chosen] else [two[a[chosen]], two[b[chosen]]]
            taker = int(place[back])
        moved = lengths[out].sum() - (lengths[back] if back is not None else 0)
        place[out] = taker
        if back is not None:
            place[back] = giver
        free[taker] -= moved
        free[giver] += moved
        return True

    changed = True
    while changed:
        changed = False
        for giver in np.argsort(-free, kind="stable"):
            while 0 < free[giver] < capacity:
                underfull = free[free < capacity]
                if underfull.sum() - underfull.max() < capacity - underfull.max():
                    return place
                if not step(int(giver)):
                    break
                changed = True
    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in its sequence, to ``pieces``.

    ``pieces`` has a ``length`` column with values from 1 to ``capacity``; other columns are kept, but for
    those named like the new ones, which are replaced.
    Sequence numbers are unique and otherwise arbitrary.  Equal rows are packed as separate pieces.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group", "_done")
    keys = pieces.columns

    def fill(last: bool, level: int):
        def run(table: pa.Table) -> pa.Table:
            lengths = table.column("length").to_numpy()
            place = pack_lengths(lengths, capacity)
            order = np.lexsort((np.arange(len(place)), place))
            sorted_lengths, sorted_place = lengths[order], place[order]
            ends = np.cumsum(sorted_lengths) - sorted_lengths
            first = np.searchsorted(sorted_place, sorted_place)
            used = np.bincount(place, lengths)
            group = table.column("_group")[0].as_py()
            fullest = np.argsort(-used, kind="stable")[:np.count_nonzero(used) // 2]
            final = (used >= 0.995 * capacity) | last
            final[fullest] = True
            done = final[sorted_place]
            return table.select(keys).take(pa.array(order)).append_column(
                "sequence_id", pa.array((level << 56) + (group << 24) + sorted_place)).append_column(
                "offset", pa.array(ends - ends[first])).append_column("_done", pa.array(done))
        return run

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    open_pieces, packed, level = materialize(pieces, "pieces"), None, 0
    while True:
        count, tokens = open_pieces.agg(F.count(F.lit(1)), F.sum("length")).first()
        groups = min(-(-count // GROUP_PIECES), (tokens or 0) // (GROUP_SEQUENCES * capacity))
        dealt = open_pieces.withColumn("_group", F.pmod(F.xxhash64(*keys, F.lit(level)), F.lit(max(groups, 1))))
        filled = materialize(dealt.groupBy("_group").applyInArrow(
            fill(groups <= 1, level), f"{schema}, sequence_id long, offset long, _done boolean"), "packed")
        done = filled.where("_done").drop("_done")
        packed = done if packed is None else packed.unionByName(done)
        if groups <= 1:
            return packed
        open_pieces, level = filled.where("not _done").select(keys), level + 1


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = spread(read_table(spark, data_dir, "documents"), "doc_id")
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir)))
