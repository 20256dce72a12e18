"""A small, safe template language for chat formats, compiled to Python closures.

A template is parsed into a syntax tree, constant parts of the tree are computed once, and each node
becomes a closure.  Templates reach nothing but the values that they are given: there are no calls, no
Python attributes and no names of Python itself.

    {{ value }}  {% set name = value %}  {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}  {% generation %} {% endgeneration %}

A dash beside a percent sign or a brace strips the white space on that side.  Values are strings, whole
numbers, true, false, none, names, ``message.role`` or ``message['role']``, ``==``, ``!=``, ``in``, ``+``,
``and``, ``or``, ``not``, parentheses and filters (``value | trim``).  Inside a loop, ``loop.first``,
``loop.last`` and ``loop.index0`` tell the position.  Text between the generation marks is what a model
is to learn.  Keys that a value lacks, and unknown names, are none; none prints as nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

Scope = dict[str, object]
Parts = Iterator[tuple[str, bool]]   # pieces of text, each with whether a model is to learn it


class TemplateError(ValueError):
    """A template that cannot be parsed, or that asks for what the language does not allow."""


class Messages:
    """The messages of one conversation, which a template can walk once, so that they need not fit in memory."""

    def __init__(self, rows: Iterable[Mapping[str, object]]):
        self._rows = iter(rows)
        self.first = next(self._rows, None)
        self._walked = False

    def __iter__(self) -> Iterator[Mapping[str, object]]:
        if self._walked:
            raise TemplateError("a template can walk the messages only once")
        self._walked = True
        if self.first is not None:
            yield self.first
            yield from self._rows


# ------------------------------------------------------------------ parsing

_TAGS = re.compile(r"(?s)(\{\{.*?\}\}|\{%.*?%\})")
_TOKENS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[\[\]().|+]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
_CONSTANTS = {"true": True, "false": False, "none": None}
_WORDS = {"and", "or", "not", "in"}


class _Expression:
    """Parses one expression by descent; the tree consists of tuples led by the node's kind."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next word or sign if it is one of those wanted."""
        if self.at < len(self.tokens):
            _, _, name, sign = self.tokens[self.at]
            if (name or sign) in wanted:
                self.at += 1
                return name or sign
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"{sign!r} is missing")

    def name(self) -> str:
        name = self.tokens[self.at][2] if self.at < len(self.tokens) else None
        if not name or name in _WORDS or name in _CONSTANTS:
            raise TemplateError("a name is missing")
        self.at += 1
        return name

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise TemplateError("an expression ends too late")
        return tree

    def _chain(self, part: Callable[[], tuple], *signs: str) -> tuple:
        left = part()
        while sign := self.take(*signs):
            left = ("op", sign, left, part())
        return left

    def either(self) -> tuple:
        return self._chain(lambda: self._chain(self.negated, "and"), "or")

    def negated(self) -> tuple:
        if self.take("not"):
            return ("not", self.negated())
        return self._chain(lambda: self._chain(self.value, "+"), "==", "!=", "in")

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
        elif self.at < len(self.tokens) and (text := self.tokens[self.at][0]):
            self.at += 1
            tree = ("constant", re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1]))
        elif self.at < len(self.tokens) and (number := self.tokens[self.at][1]):
            self.at += 1
            tree = ("constant", int(number))
        elif word := self.take(*_CONSTANTS):
            tree = ("constant", _CONSTANTS[word])
        else:
            tree = ("name", self.name())
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                tree = ("item", tree, self.either())
                self.need("]")
            else:
                tree = ("item", tree, ("constant", self.name())) if sign == "." else ("filter", self.name(), tree)
        return tree


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    pieces = _TAGS.split(source)
    for i in range(1, len(pieces), 2):
        tag = pieces[i]
        if tag[2] == "-":
            pieces[i - 1] = pieces[i - 1].rstrip()
        if tag[-3] == "-":
            pieces[i + 1] = pieces[i + 1].lstrip()
        body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        pieces[i] = ("show", body) if tag[1] == "{" else ("do", *(body.split(None, 1) + ["", ""])[:2])
    rest = iter([piece for piece in pieces if piece])

    def block(*ends: str) -> tuple[tuple, str, str]:
        """The nodes up to one of the closing words, that word and what stands behind it."""
        nodes = []
        for piece in rest:
            if isinstance(piece, str):
                nodes.append(("text", piece))
            elif piece[0] == "show":
                nodes.append(("show", _Expression(piece[1]).whole()))
            elif piece[1] in ends:
                return ("block", nodes), piece[1], piece[2]
            elif piece[1] == "set":
                target, _, value = piece[2].partition("=")
                nodes.append(("set", _Expression(target).name(), _Expression(value).whole()))
            elif piece[1] == "generation":
                nodes.append(("learn", block("endgeneration")[0]))
            elif piece[1] == "for":
                head = _Expression(piece[2])
                name = head.name()
                head.need("in")
                nodes.append(("for", name, head.whole(), block("endfor")[0]))
            elif piece[1] == "if":
                branches, word, condition = [], "elif", piece[2]
                while word != "endif":
                    test = _Expression(condition).whole() if word == "elif" else ("constant", True)
                    body, word, condition = block("endif") if word == "else" else block("elif", "else", "endif")
                    branches.append((test, body))
                nodes.append(("if", branches))
            else:
                raise TemplateError(f"unknown statement {piece[1]!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return ("block", nodes), "", ""

    return block()[0]


# ------------------------------------------------------------------ meaning

def _text(value: object) -> str:
    return "" if value is None else str(value)


def _item(value: object, key: object) -> object:
    if isinstance(value, Messages) and isinstance(key, int):
        if key == 0:
            return value.first
        raise TemplateError("only the first message can be picked by its number")
    return value.get(key) if isinstance(value, Mapping) else None


def _add(a: object, b: object) -> object:
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


_OPERATIONS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": _add, "in": lambda a, b: _text(a) in _text(b)}


def fold(tree: tuple, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """The tree with all that does not depend on values computed, and neighbouring texts joined."""
    kind = tree[0]
    if kind == "op":
        sign, left, right = tree[1], fold(tree[2], filters), fold(tree[3], filters)
        if left[0] == "constant" and sign in ("and", "or"):
            return right if bool(left[1]) == (sign == "and") else left
        if left[0] == right[0] == "constant":
            return ("constant", _OPERATIONS[sign](left[1], right[1]))
        return (kind, sign, left, right)
    if kind == "not":
        inner = fold(tree[1], filters)
        return ("constant", not inner[1]) if inner[0] == "constant" else (kind, inner)
    if kind == "filter":
        if tree[1] not in filters:
            raise TemplateError(f"unknown filter {tree[1]!r}")
        inner = fold(tree[2], filters)
        return ("constant", filters[tree[1]](_text(inner[1]))) if inner[0] == "constant" else (kind, tree[1], inner)
    if kind == "item":
        return (kind, fold(tree[1], filters), fold(tree[2], filters))
    if kind == "show":
        inner = fold(tree[1], filters)
        return ("text", _text(inner[1])) if inner[0] == "constant" else (kind, inner)
    if kind in ("set", "learn", "for"):
        return (*tree[:1], *[fold(part, filters) if isinstance(part, tuple) else part for part in tree[1:]])
    if kind == "if":
        branches = []
        for test, body in tree[1]:
            test = fold(test, filters)
            if test[0] != "constant" or test[1]:
                branches.append((test, fold(body, filters)))
            if test[0] == "constant" and test[1]:
                break
        if not branches:
            return ("block", [])
        return branches[0][1] if branches[0][0][0] == "constant" else (kind, branches)
    if kind == "block":
        nodes: list[tuple] = []
        for node in (fold(node, filters) for node in tree[1]):
            for part in node[1] if node[0] == "block" else [node]:
                if part[0] == "text" and nodes and nodes[-1][0] == "text":
                    part = ("text", nodes.pop()[1] + part[1])
                nodes.append(part)
        return (kind, nodes)
    return tree


def _value(tree: tuple, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], object]:
    """The closure that computes an expression."""
    kind = tree[0]
    if kind == "constant":
        return lambda scope: tree[1]
    if kind == "name":
        return lambda scope: scope.get(tree[1])
    if kind == "not":
        inner = _value(tree[1], filters)
        return lambda scope: not inner(scope)
    if kind == "filter":
        change, inner = filters[tree[1]], _value(tree[2], filters)
        return lambda scope: change(_text(inner(scope)))
    left, right = _value(tree[-2], filters), _value(tree[-1], filters)
    if kind == "item":
        return lambda scope: _item(left(scope), right(scope))
    if tree[1] == "and":
        return lambda scope: left(scope) and right(scope)
    if tree[1] == "or":
        return lambda scope: left(scope) or right(scope)
    operation = _OPERATIONS[tree[1]]
    return lambda scope: operation(left(scope), right(scope))


def _statement(tree: tuple, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Parts]:
    """The closure that renders a node, piece by piece."""
    kind = tree[0]
    if kind == "text":
        fixed = ((tree[1], False),)
        return lambda scope: fixed
    if kind == "show":
        value = _value(tree[1], filters)
        return lambda scope: ((_text(value(scope)), False),)
    if kind == "set":
        value = _value(tree[2], filters)
        return lambda scope: scope.update({tree[1]: value(scope)}) or ()
    if kind == "learn":
        inner = _statement(tree[1], filters)
        return lambda scope: ((text, True) for text, _ in inner(scope))
    if kind == "if":
        branches = [(_value(test, filters), _statement(body, filters)) for test, body in tree[1]]
        return lambda scope: next((body(scope) for test, body in branches if test(scope)), ())
    if kind == "for":
        name, values, body = tree[1], _value(tree[2], filters), _statement(tree[3], filters)

        def loop(scope: Scope) -> Parts:
            found = values(scope)
            if not isinstance(found, Messages):
                raise TemplateError("only the messages can be walked")
            rows, i = iter(found), 0
            row = next(rows, None)
            while row is not None:
                after = next(rows, None)
                yield from body({**scope, name: row, "loop": {"first": i == 0, "last": after is None, "index0": i}})
                row, i = after, i + 1
        return loop
    nodes = [_statement(node, filters) for node in tree[1]]

    def run(scope: Scope) -> Parts:
        for node in nodes:
            yield from node(scope)
    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., Parts]:
    """A function of named values that renders the template piece by piece; see the module's description.

    ``filters`` adds functions from text to text to the filter ``trim``.  What a loop sets ends with its turn.
    """
    known = {"trim": str.strip, **(filters or {})}
    run = _statement(fold(parse(source), known), known)
    return lambda **values: run(values)
