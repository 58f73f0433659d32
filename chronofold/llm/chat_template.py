"""Chat formatting with a small sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and the tree is turned
into Python closures that stream the formatted conversation::

    {% for m in messages %}<turn>{{ m.role | escape }}<says>
    {% if m.role == "assistant" %}{% generation %}{{ m.text | escape }}{% endgeneration %}
    {% else %}{{ m.text | escape }}{% endif %}</turn>{% endfor %}

Templates can read names, the fields ``role`` and ``text`` of a message, strings and
numbers, compare (``==``, ``!=``), join (``~``), use ``not``, ``and``, ``or``, and the filters
``escape``, ``trim``, ``lower`` and ``upper``. There are no calls, attributes or imports, so
a template can do nothing but format text. ``generation`` marks what a model should learn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns in the standard template.
CONTROLS = ("<turn>", "<says>", "</turn>")
TEMPLATE = ('{% for m in messages %}<turn>{{ m.role | escape }}<says>{% if m.role == "assistant" %}'
            "{% generation %}{{ m.text | escape }}{% endgeneration %}"
            "{% else %}{{ m.text | escape }}{% endif %}</turn>{% endfor %}")
#: A row of formatted text is closed after a turn once it holds so many characters.
PART_CHARS = 1 << 16

_CONTROL = re.compile("|".join(map(re.escape, (*CONTROLS, "\\"))))
_TURN = re.compile("<turn>(.*?)<says>(.*?)</turn>", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.()]))""")


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character, and double backslashes."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}
Render = Callable[[dict], Iterator[tuple[str, bool]]]


class Parser:
    """Recursive descent over a template's tags; expressions and statements are tuples."""

    def __init__(self, template: str):
        self.parts = [p for p in re.split(r"(\{%.*?%\}|\{\{.*?\}\})", template, flags=re.S) if p]
        self.at = 0

    def body(self, *ends: str) -> tuple[list[tuple], str]:
        found: list[tuple] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                found.append(("put", Expression(part[2:-2]).whole()))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                word = tag.split(None, 1)[0] if tag else ""
                if word in ends:
                    return found, tag
                found.append(self.statement(word, tag[len(word):]))
            else:
                found.append(("put", ("text", part)))
        if ends:
            raise ValueError(f"the template ends without {' or '.join(ends)}")
        return found, ""

    def statement(self, word: str, rest: str) -> tuple:
        if word == "for":
            m = re.fullmatch(r"\s*(\w+)\s+in\s+(\w+)\s*", rest)
            if not m:
                raise ValueError(f"can't read: for{rest}")
            return "for", m[1], m[2], self.body("endfor")[0]
        if word == "generation":
            return "generation", self.body("endgeneration")[0]
        if word == "if":
            then, end = self.body("elif", "else", "endif")
            other: list[tuple] = []
            if end.startswith("elif"):
                other = [self.statement("if", end[4:])]
            elif end == "else":
                other = self.body("endif")[0]
            return "if", Expression(rest).whole(), then, other
        raise ValueError(f"unknown tag: {word}")


class Expression:
    """Parses one expression: or, and, not, comparison, join, filters, fields."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise ValueError(f"can't read: {source[at:]}")
            self.tokens.append(m[m.lastindex] if m.lastindex != 1 else ("text", re.sub(r"\\(.)", r"\1", m[1][1:-1])))
            at = m.end()

    def take(self, *words: str):
        if self.tokens and self.tokens[0] in words:
            return self.tokens.pop(0)
        return None

    def whole(self) -> tuple:
        found = self.chain(0)
        if self.tokens:
            raise ValueError(f"unexpected: {self.tokens[0]}")
        return found

    def chain(self, level: int) -> tuple:
        if level == 2 and self.take("not"):
            return "not", self.chain(2)
        operators = (("or",), ("and",), ("==", "!="), ("~",))
        if level == len(operators):
            return self.filtered()
        left = self.chain(level + 1)
        while sign := self.take(*operators[level]):
            left = (sign, left, self.chain(level + 1))
        return left

    def filtered(self) -> tuple:
        found = self.value()
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else None
            if name not in FILTERS:
                raise ValueError(f"unknown filter: {name}")
            found = ("filter", name, found)
        return found

    def value(self) -> tuple:
        if self.take("("):
            found = self.chain(0)
            if not self.take(")"):
                raise ValueError("a bracket is not closed")
            return found
        if not self.tokens:
            raise ValueError("an expression is missing")
        token = self.tokens.pop(0)
        if isinstance(token, tuple):
            return token
        if token.isdigit():
            return "text", token
        if not re.fullmatch(r"[A-Za-z]\w*", token):
            raise ValueError(f"unexpected: {token}")
        if self.take("."):
            field = self.tokens.pop(0) if self.tokens else None
            if field not in ("role", "text"):
                raise ValueError(f"unknown field: {field}")
            return "field", token, field
        return "name", token


def fold_constants(node: tuple) -> tuple:
    """Replace expressions without names by their values."""
    if node[0] in ("text", "name", "field"):
        return node
    parts = [fold_constants(x) if isinstance(x, tuple) else x for x in node]
    inner = [x for x in parts if isinstance(x, tuple)]
    if all(x[0] == "text" for x in inner):
        return "text", _evaluator(tuple(parts))({})
    return tuple(parts)


def _evaluator(node: tuple) -> Callable[[dict], str]:
    """A closure that gives an expression's value; false is the empty string."""
    kind = node[0]
    if kind == "text":
        return lambda names, value=node[1]: value
    if kind == "name":
        return lambda names, key=node[1]: names.get(key, "")
    if kind == "field":
        return lambda names, key=node[1], field=node[2]: names[key][field]
    if kind == "filter":
        return lambda names, f=FILTERS[node[1]], x=_evaluator(node[2]): f(x(names))
    if kind == "not":
        return lambda names, x=_evaluator(node[1]): "" if x(names) else "true"
    a, b = _evaluator(node[1]), _evaluator(node[2])
    return {"~": lambda names: a(names) + b(names), "or": lambda names: a(names) or b(names),
            "and": lambda names: a(names) and b(names), "==": lambda names: "true" if a(names) == b(names) else "",
            "!=": lambda names: "true" if a(names) != b(names) else ""}[kind]


def _renderer(nodes: list[tuple], learned: bool = False) -> Render:
    """A closure that yields a body's text as (text, whether it is to be learned)."""
    steps: list[Render] = []
    fixed = ""
    for node in [*nodes, ("end",)]:
        if node[0] == "put" and (value := fold_constants(node[1]))[0] == "text":
            fixed += value[1]
            continue
        if fixed:
            steps.append(lambda names, text=fixed: iter([(text, learned)]))
            fixed = ""
        if node[0] == "put":
            steps.append(lambda names, x=_evaluator(value): iter([(x(names), learned)]))
        elif node[0] == "generation":
            steps.append(_renderer(node[1], True))
        elif node[0] == "if":
            steps.append(lambda names, test=_evaluator(fold_constants(node[1])), yes=_renderer(node[2], learned),
                         no=_renderer(node[3], learned): (yes if test(names) else no)(names))
        elif node[0] == "for":
            steps.append(lambda names, item=node[1], over=node[2], inner=_renderer(node[3], learned): (
                piece for x in names[over] for piece in inner({**names, item: x})))
    return lambda names: (piece for step in steps for piece in step(names))


def compile_template(template: str) -> Render:
    """The template as a function of ``{"messages": ...}``; messages may be an iterator, read once."""
    return _renderer(Parser(template).body()[0])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                       ("learned", pa.list_(pa.list_(pa.int64())))])


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``formatted`` and ``learned`` (start and end of each stretch to
    learn, in code points of the part). A conversation is streamed in parts, so it may have any
    number of turns. Turns go by ``turn`` (nulls first), then role and text; repeated rows are
    turns of their own; null roles and texts are empty.
    """
    compile_template(template)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        rows, held = [], 0
        for conv_id, messages in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            pieces, learned, size, part = [], [], 0, 0
            for text, learn in run({"messages": ({"role": m["role"] or "", "text": m["text"] or ""} for m in messages)}):
                if learn and text:
                    learned.append([size, size + len(text)])
                pieces.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    rows.append({"conv_id": conv_id, "part": part, "formatted": "".join(pieces), "learned": learned})
                    pieces, learned, size, part, held = [], [], 0, part + 1, held + size
                if held > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, FORMATTED)
                    rows, held = [], 0
            rows.append({"conv_id": conv_id, "part": part, "formatted": "".join(pieces), "learned": learned})
            held += size + 100
        yield pa.RecordBatch.from_pylist(rows, FORMATTED)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, part long, formatted string, learned array<array<long>>")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back (standard template) and digest their turns and learned text.

    ``turns_sha256`` covers role, line feed, text, line feed for each turn; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text marked to be learned.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss, n, learned, size, rest, half = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, "", ""
            for part in parts:
                text = part["formatted"]
                size += len(text)
                for start, end in part["learned"]:
                    own = half + text[start:end]
                    # A part may end between a backslash and the character that it escapes.
                    odd = end == len(text) and (len(own) - len(own.rstrip("\\"))) % 2
                    own, half = (own[:-1], "\\") if odd else (own, "")
                    own = unescape(own)
                    learned += len(own)
                    loss.update(own.encode("utf-8", "surrogatepass"))
                rest += text
                end = 0
                for m in _TURN.finditer(rest):
                    turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode("utf-8", "surrogatepass"))
                    n, end = n + 1, m.end()
                rest = rest[end:]
            if rest:
                raise ValueError(f"conversation {conv_id} ends inside a turn")
            rows.append({"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                         "loss_sha256": loss.hexdigest(), "formatted_chars": size})
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and describe each one from what was stored."""
    return formatted_digests(format_conversations(turns).checkpoint())
