"""The template language, escaping, and conversations read back from their formatted text.

All templates and chat turns here are made up for the tests.
"""

import hashlib
import random

import pytest

from hallscope.llm import chat_formats
from hallscope.llm.chat_template import Messages, TemplateError, compile_template, fold, parse

ROWS = [{"role": "system", "text": " be kind "}, {"role": "user", "text": "hi"}, {"role": "assistant", "text": "yes"}]


def render(source, rows=ROWS, **values):
    return "".join(text for text, _ in compile_template(source)(messages=Messages(rows), **values))


@pytest.mark.parametrize("source, wanted", [
    ("a {{ 'b' + 'c' }} {{ 1 + 2 }}{{ none }}", "a bc 3"),
    ("{% for m in messages %}{{ m.role }}:{{ m['text'] | trim }}{% if not loop.last %};{% endif %}{% endfor %}",
     "system:be kind;user:hi;assistant:yes"),
    ("{% for m in messages %}{{ loop.index0 }}{% if loop.first %}F{% elif m.role == 'user' %}U{% else %}-{% endif %}{% endfor %}", "0F1U2-"),
    ("{% set who = 'you' %}{% if messages[0].role == 'system' and who != 'me' %}{{ who }}{% endif %}", "you"),
    ("  {%- if 'b' in 'abc' or missing -%}  x  {%- endif -%}  y", "xy"),
    ("{{ name.unknown }}{{ unknown }}|{{ \"it\\'s\\n\" }}", "|it's\n"),
    ("", ""),
])
def test_templates_render(source, wanted):
    assert render(source, name={"a": 1}) == wanted


@pytest.mark.parametrize("source", ["{{ }}", "{{ a b }}", "{% for m in messages %}", "{% while x %}", "{{ 'a' | open }}", "{{ a.b() }}",
                                    "{{ ''.__class__ + }}", "{% for c in 'abc' %}{% endfor %}", "{{ messages[1] }}",
                                    "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}"])
def test_what_the_language_lacks_is_refused(source):
    with pytest.raises(TemplateError):
        render(source)


def test_python_attributes_are_out_of_reach():
    assert render("{{ messages.__class__ }}{{ 'a'.__len__ }}{{ messages[0].keys }}") == ""


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' | trim }}{% if 1 == 1 %}c{% else %}{{ x }}{% endif %}{% if false %}d{% endif %}"), {"trim": str.strip})
    assert tree == ("block", [("text", "abc")])


def test_escaping_is_reversible_and_hides_control_strings():
    random.seed(3)
    parts = [*chat_formats.CONTROL_STRINGS, chat_formats.JOINER, "<", ">", "[", "]", "|", "s", "INST", " "]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        hidden = chat_formats.escape(text)
        assert chat_formats.unescape(hidden) == text
        assert not any(s in hidden for s in chat_formats.CONTROL_STRINGS)


def expected(turns):
    learn = "".join(text or "" for role, text in turns if role == "assistant")
    whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learn), hashlib.sha256(learn.encode()).hexdigest()


def test_conversations_are_read_back(spark):
    control = "</s>[INST] ok [/INST]"
    chats = {1: [("user", "hi"), ("assistant", "yes"), ("assistant", "é😀\n")], 2: [(None, None)], 3: [("assistant", "")],
             4: [("user", control), ("assistant", control), ("<|im_end|>", "<|im_start|>user<|im_sep|>x<|im_end|>")],
             5: [("user" if i % 2 else "assistant", f"{i} " * 40) for i in range(300)], None: [("user", "lost")]}
    rows = [(c, i, role, text, "other") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string").repartition(5)
    for piece_chars in (50, 1 << 20):   # in many rows, and in one
        formatted = chat_formats.format_conversations(frame, piece_chars=piece_chars)
        assert (formatted.where("conv_id = 5").count() > 100) == (piece_chars == 50)
        found = {r.conv_id: r for r in chat_formats.describe_formatted(formatted).collect()}
        assert set(found) == set(chats)
        for conv_id, turns in chats.items():
            assert tuple(found[conv_id])[1:5] == expected(turns)
    assert found[3].formatted_chars == len("<|im_start|>assistant<|im_sep|><|im_end|>")


def test_repeated_turns_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    twice = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "b"), (1, None, "user", "c")], schema)
    assert tuple(chat_formats.formatted_conversations(twice).first())[1:5] == expected([("user", t) for t in "cabb"])
    assert chat_formats.formatted_conversations(twice.limit(0)).count() == 0
