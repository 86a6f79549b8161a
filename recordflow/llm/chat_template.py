"""A small sandboxed template language for conversations, compiled to Python closures.

Text stands for itself, ``{{ expression }}`` inserts a value, and these blocks control the rest::

    {% for m in messages %} ... {% endfor %}      {% if c %} ... {% elif d %} ... {% else %} ... {% endif %}
    {% set name = expression %}                   {% generation %} ... {% endgeneration %}

Expressions have strings, integers, ``true``, ``false``, ``none``, names, ``a.b`` and ``a["b"]`` (keys of a mapping only),
``==`` ``!=`` ``+`` ``not`` ``and`` ``or``, parentheses, and filters (``value | name``).  In a loop, ``loop.first``, ``loop.last`` and
``loop.index`` are known.  A template reaches nothing but the values and filters it is given.

``compile_template`` parses the source into a tree, computes constant parts beforehand, and makes a closure of each node.
Rendering is lazy: a loop takes one message at a time, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import Any, NamedTuple

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
#: A piece of output, and whether it stands under a generation marker.
Piece = tuple[str, bool]
Render = Callable[[Scope, bool], Iterator[Piece]]
Filters = Mapping[str, Callable[[Any], Any]]


class TemplateError(ValueError):
    """The template can't be parsed."""


class Node(NamedTuple):
    """A node of the syntax tree: its kind, and what belongs to it (values, names and other nodes)."""

    kind: str
    parts: tuple


PARTS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)
TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+.|()\[\]]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
WORDS = {"true": True, "false": False, "none": None}
ENDS = {"for": "endfor", "generation": "endgeneration"}


class _Expression:
    """Parses one expression, from the loosest operator to the tightest."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            m = TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(next((k, v) for k, v in enumerate(m.groups()) if v is not None))
            at = m.end()
        self.tokens.append((4, ""))

    def take(self, *wanted: str) -> str | None:
        kind, value = self.tokens[0]
        if kind in (2, 3) and value in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[0][0] != 4:
            raise TemplateError(f"{self.tokens[0][1]!r} is left over in {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while sign := self.take("==", "!="):
            node = Node(sign, (node, self.added()))
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while True:
            if self.take("|"):
                node = Node("filter", (node, self.name()))
            elif self.take("."):
                node = Node("key", (node, Node("constant", (self.name(),))))
            elif self.take("["):
                node = Node("key", (node, self.either()))
                self.need("]")
            else:
                return node

    def name(self) -> str:
        kind, value = self.tokens.pop(0)
        if kind != 2:
            raise TemplateError(f"a name is missing in {self.source!r}")
        return value

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        kind, value = self.tokens.pop(0)
        if kind == 0:
            return Node("constant", (re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.S),))
        if kind == 1:
            return Node("constant", (int(value),))
        if kind == 2:
            return Node("constant", (WORDS[value],)) if value in WORDS else Node("name", (value,))
        raise TemplateError(f"a value is missing in {self.source!r}")


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in PARTS.finditer(source):
        parts += [("text", source[at : m.start()]), ("block", m[1]) if m[1] is not None else ("value", m[2])]
        at = m.end()
    parts = [*parts, ("text", source[at:]), ("block", "")]

    def body(*ends: str) -> tuple[Node, str]:
        nodes: list[Node] = []
        while True:
            kind, content = parts.pop(0)
            if kind == "text":
                nodes.append(Node("text", (content,)))
                continue
            if kind == "value":
                nodes.append(Node("value", (_Expression(content).whole(),)))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return Node("all", tuple(nodes)), content
            if word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
                nodes.append(Node("for", (m[1], _Expression(m[2]).whole(), body(ENDS[word])[0])))
            elif word == "generation":
                nodes.append(Node("generation", (body(ENDS[word])[0],)))
            elif word == "set" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s*=\s*(.+)", rest.strip(), re.S)):
                nodes.append(Node("set", (m[1], _Expression(m[2]).whole())))
            elif word == "if":
                nodes.append(branch(rest))
            else:
                raise TemplateError(f"unexpected {content!r}" if content else f"{ends[-1]!r} is missing")

    def branch(condition: str) -> Node:
        yes, end = body("elif", "else", "endif")
        no = Node("all", ())
        if end.startswith("elif"):
            no = branch(end[4:])
        elif end == "else":
            no = body("endif")[0]
        return Node("if", (_Expression(condition).whole(), yes, no))

    return body("")[0]


def written(value: Any) -> str:
    return "" if value is None else str(value)


def _both(kind: str, a: Any, b: Any) -> Any:
    if kind == "+":
        return a + b if isinstance(a, int) and isinstance(b, int) else written(a) + written(b)
    return (a == b) == (kind == "==")


def fold(node: Node, filters: Filters) -> Node:
    """``node`` with its constant parts computed, texts joined, and branches that are never taken left out."""
    parts = tuple(fold(p, filters) if isinstance(p, Node) else p for p in node.parts)
    constant = [p.parts[0] for p in parts if isinstance(p, Node) and p.kind == "constant"]
    if node.kind in ("==", "!=", "+") and len(constant) == 2:
        return Node("constant", (_both(node.kind, *constant),))
    if node.kind == "not" and constant:
        return Node("constant", (not constant[0],))
    if node.kind in ("and", "or") and parts[0].kind == "constant":
        return parts[1] if bool(parts[0].parts[0]) == (node.kind == "and") else parts[0]
    if node.kind == "filter" and constant and parts[1] in filters:
        return Node("constant", (filters[parts[1]](constant[0]),))
    if node.kind == "value" and constant:
        return Node("text", (written(constant[0]),))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind == "all":
        row: list[Node] = []
        for p in chain.from_iterable(p.parts if p.kind == "all" else (p,) for p in parts):
            if p.kind == "text" and row and row[-1].kind == "text":
                row[-1] = Node("text", (row[-1].parts[0] + p.parts[0],))
            elif p != Node("text", ("",)):
                row.append(p)
        return Node("all", tuple(row))
    return Node(node.kind, parts)


def _value(node: Node, filters: Filters) -> Value:
    """A closure that computes an expression."""
    kind, parts = node
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    first = _value(parts[0], filters)
    if kind == "not":
        return lambda scope: not first(scope)
    if kind == "filter":
        if parts[1] not in filters:
            raise TemplateError(f"there is no filter {parts[1]!r}")
        return lambda scope: filters[parts[1]](first(scope))
    second = _value(parts[1], filters)
    if kind == "key":
        return lambda scope: of.get(second(scope)) if isinstance(of := first(scope), Mapping) else None
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    return lambda scope: _both(kind, first(scope), second(scope))


def _render(node: Node, filters: Filters) -> Render:
    """A closure that yields the output of a node piece by piece."""
    kind, parts = node
    if kind == "text":
        return lambda scope, marked: iter([(parts[0], marked)])
    if kind == "all":
        inner = [_render(p, filters) for p in parts]
        return lambda scope, marked: (piece for each in inner for piece in each(scope, marked))
    if kind == "generation":
        content = _render(parts[0], filters)
        return lambda scope, marked: content(scope, True)
    if kind == "value":
        value = _value(parts[0], filters)
        return lambda scope, marked: iter([(written(value(scope)), marked)])
    if kind == "if":
        test, yes, no = _value(parts[0], filters), _render(parts[1], filters), _render(parts[2], filters)
        return lambda scope, marked: (yes if test(scope) else no)(scope, marked)
    name, value = parts[0], _value(parts[1], filters)
    if kind == "set":

        def assign(scope: Scope, marked: bool) -> Iterator[Piece]:
            scope[name] = value(scope)
            return iter(())

        return assign
    content = _render(parts[2], filters)

    def loop(scope: Scope, marked: bool) -> Iterator[Piece]:
        items, end = iter(value(scope) or ()), object()
        now, index = next(items, end), 1
        while now is not end:
            after = next(items, end)
            yield from content(scope | {name: now, "loop": {"first": index == 1, "last": after is end, "index": index}}, marked)
            now, index = after, index + 1

    return loop


def compile_template(source: str, filters: Filters | None = None) -> Callable[[Iterable[Mapping[str, Any]]], Iterator[Piece]]:
    """A function that renders ``messages`` as pieces of text, each with whether it is marked as generated."""
    filters = filters or {}
    render = _render(fold(parse(source), filters), filters)
    return lambda messages: render({"messages": messages}, False)
