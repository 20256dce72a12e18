"""Conversations as training text: every turn marked, with the spans that a model is to learn.

A template says how turns are written (see ``chat_template``).  Control strings inside roles and texts
are escaped, so that no text can open or close a turn, and the text of every turn can be read back
unchanged.  A conversation goes through one task turn by turn, as its digests are taken in order;
a very long one is stored in several rows, so no task holds it whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.llm.chat_template import Messages, compile_template
from hallscope.session import fresh_dir

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that tokenizers of chat models take for control tokens.
CONTROL_STRINGS = [TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
JOINER = "\u2060"   # the invisible word joiner, put behind a control string's first character
TEMPLATE = """
{%- for message in messages -%}
  {{ '<|im_start|>' + (message.role | escape) + '<|im_sep|>' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.text | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.text | escape }}
  {%- endif -%}
  {{ '<|im_end|>' }}
{%- endfor -%}"""

PIECE_CHARS = 1 << 20    # a longer conversation goes on in another row
_BATCH_CHARS = 4 << 20

# No control string holds the first character of any a second time, so matches never overlap, and none can
# begin in a text and end in the mark that follows it.
_CONTROL = re.compile("|".join(f"(?<={re.escape(s[0])}){JOINER}*(?={re.escape(s[1:])})" for s in CONTROL_STRINGS))
_TURNS = re.compile(f"(?s){re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}")


def escape(text: str) -> str:
    """The text with one more joiner in every control string; ``unescape`` takes it out again."""
    return _CONTROL.sub(lambda found: found[0] + JOINER, text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[0][1:], text)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Render ``conversations(conv_id, turn, role, text)``: ``conv_id, piece, last, text, learned``.

    ``learned`` holds the start and the end of each span to learn, in characters of the row's text.  Turns
    are ordered by number, then role and text, nulls first; repeated rows are turns of their own.  A null
    role or text is empty.  Other columns are left out.  An empty table gives no rows.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        render = compile_template(template, {"escape": escape})
        for conv_id, turns in groupby(rows(batches), itemgetter(0)):
            piece, parts, size, learned = 0, [], 0, []
            for text, learn in render(messages=Messages({"role": role, "text": text} for _, role, text in turns)):
                if size >= piece_chars:
                    yield conv_id, piece, False, "".join(parts), learned
                    piece, parts, size, learned = piece + 1, [], 0, []
                if learn and text:
                    learned += [size, size + len(text)]
                parts.append(text)
                size += len(text)
            yield conv_id, piece, True, "".join(parts), learned

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for row in pieces(batches):
            found.append(row)
            size += len(row[3])
            if size > _BATCH_CHARS:
                yield _batch(found, schema)
                found, size = [], 0
        if found:
            yield _batch(found, schema)

    ordered = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64() if id_type in ("bigint", "int") else pa.string()), ("piece", pa.int32()),
                        ("last", pa.bool_()), ("text", pa.string()), ("learned", pa.list_(pa.int32()))])
    return ordered.mapInArrow(run, "conv_id {}, piece int, last boolean, text string, learned array<int>".format(
        "bigint" if id_type in ("bigint", "int") else "string"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read the turns of the standard template back and describe each conversation by digests.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (of all text to learn) and ``formatted_chars``.  Only conversations stored
    in several rows are brought together again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        found = []
        for conv_id, pieces in groupby(rows, itemgetter(0)):
            turns, learn, n_turns, loss_chars, size, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, _, last, text, learned in pieces:
                size += len(text)
                for start, stop in zip(learned[::2], learned[1::2]):
                    own = unescape(text[start:stop])
                    loss_chars += len(own)
                    learn.update(own.encode())
                rest, end = rest + text, 0
                for turn in _TURNS.finditer(rest):
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n_turns, end = n_turns + 1, turn.end()
                rest = rest[end:]
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learn.hexdigest(), size))
            if len(found) == 10_000:
                yield _batch(found, schema)
                found = []
        if found:
            yield _batch(found, schema)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", pa.int64() if id_type == "bigint" else pa.string()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    whole = F.col("last") & (F.col("piece") == 0)
    cut = formatted.where(~whole).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return formatted.where(whole).unionByName(cut).select("conv_id", "piece", "last", "text", "learned").mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Write conversations as training text, and describe what the files hold."""
    path = fresh_dir(conversations.sparkSession, "chats")
    format_conversations(conversations).write.option("compression", "zstd").parquet(path)
    return describe_formatted(conversations.sparkSession.read.parquet(path))
