"""Encoding, token files and packing against direct computation with the tokenizers library."""

import math
import os
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hallscope.llm import packing, token_files
from hallscope.llm.hashing import text_steps
from hallscope.llm.tokens import Encoder, tokenizer_path

# Made-up texts with the white space and control characters that decide where a text may be cut.
TEXTS = ["The cat  sat.", "", None, " lead", "trail ", "a\n b\n\n  c", "x\t y \t z", "it's we'll I'd '  's", "\x1c a\x1d  b \x1f",
         "é\u00a0 ß \u3000 日本 語", "   ", "\n", "a" * 5000, "word " * 3000, "1 22  333 $% ^&", "the end.\nNext, one!! a|b x%%%\n\ny z.\n", "a ²,³ ab's, c.'ll .", "The cat  sat."]


@lru_cache
def whole_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def whole_ids(text):
    return whole_tokenizer().encode(text or "", add_special_tokens=False).ids


def packed_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_parts_encode_like_whole_texts():
    encoder, draw = Encoder(tokenizer_path("byte_bpe_50k.json")), np.random.default_rng(8)
    bits = ["a", "Bc", "é", "日", "1", "23", "²", "'s", "'", "’", ",", "-", "\n", "\r\n", "\t", " ", "  ", "\u00a0", "\u3000", "\u2003", "\x85",
            "\x1c", "\u200b", "😀", "<|endoftext|>", "'ll", "«"]
    mixed = ["".join(draw.choice(bits, draw.integers(0, 12))) for _ in range(20_000)]
    for texts in (TEXTS, mixed, mixed[:5], TEXTS):   # later passes find parts among the known ones
        for _, data, offsets in text_steps(pa.array(texts, pa.string()), 50_000):
            ids, ends = encoder.encode(data, offsets, 0)
            for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
                assert ids[ends[i]:ends[i + 1]].tolist() == [*whole_ids(data[start:stop].tobytes().decode()), 0]


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i * 5 % 18, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in token_files.id_checksums(token_files.read_token_files(spark, str(tmp_path / "t"))).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = [*whole_ids(text), 0]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(packed_bytes(ids)))
        start += len(ids)
    stored = token_files.read_token_files(spark, str(tmp_path / "t")).where("doc_id = 5").first()
    assert stored.token_ids == [*whole_ids(TEXTS[1]), 0]


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_pieces_cover_each_document(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 100).collect()
    for doc_id, text in enumerate(TEXTS):
        ids, own = [*whole_ids(text), 0], sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert [p.ids_crc32 for p in own] == [zlib.crc32(packed_bytes(ids[p.start:p.start + p.length])) for p in own]
        assert sum(p.length for p in own) == len(ids) and all(p.length == 100 for p in own[1:])


def test_packing_fills_sequences_without_overlap(spark):
    lengths = np.random.default_rng(5).integers(1, 61, 5000).tolist() + [100] * 50 + [60] * 50
    pieces = spark.createDataFrame([(i % 4000, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset_note string")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(sequences) <= math.ceil(sum(lengths) / 100) * 1.002 + 1


def test_packing_many_pieces_that_cannot_share(spark):
    pieces = spark.range(5000).selectExpr("id as doc_id", "60L as length")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(5000))
    assert len({r.sequence_id for r in rows}) == 5000 and {r.offset for r in rows} == {0}


def test_packing_many_pieces_far_shorter_than_a_sequence(spark):
    rows = packing.pack(spark.range(5000).selectExpr("id as doc_id", "1L as length"), 2500).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5000 and len({r.sequence_id for r in rows}) == 2


def test_local_search_empties_a_sequence():
    # Best-fit alone opens three sequences for these lengths; two hold them exactly.
    place = packing.pack_lengths(np.array([6, 5, 5, 4, 2, 2]), 12)
    assert len(set(place.tolist())) == 2


def test_local_search_exchanges_short_pieces():
    # The pair that lets another piece in is beyond a sequence's longest pieces.
    draw = np.random.default_rng(1)
    for _ in range(20):
        lengths = draw.integers(1, 40, 60)
        place = packing.pack_lengths(lengths, 100)
        assert np.bincount(place, lengths).max() <= 100 and len(set(place.tolist())) <= -(-lengths.sum() // 100) + 1


def test_packing_replaces_columns_named_like_its_own(spark):
    pieces = spark.range(5).selectExpr("id as doc_id", "7L as length", "'x' as sequence_id", "1 as offset", "2 as _group", "3 as other")
    rows = packing.pack(pieces, 20).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5 and {r.other for r in rows} == {3}


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0
