"""A small sandboxed template language, compiled to Python closures.

Templates hold text, ``{{ value }}`` and the blocks ``for``, ``if`` / ``else`` and
``generation``, which marks what a model is trained to produce.  Values are names, dotted
fields, string literals, ``==``, ``!=``, ``+`` and the filters ``escape``, ``upper`` and
``trim``.  Nothing else of Python can be reached.  A template is parsed into a syntax tree,
constant parts are folded, and each node becomes a closure.  Rendering is lazy: a loop reads
its items one at a time, so a conversation of any length is never held whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

Piece = tuple[str, bool]
Node = tuple
TAG = re.compile(r"\{\{\s*(.*?)\s*\}\}|\{%\s*(.*?)\s*%\}", re.S)
TOKEN = re.compile(r"\s*(?:(\"[^\"]*\"|'[^']*')|([A-Za-z_][\w.]*)|(==|!=|[+|()]))")


class TemplateError(ValueError):
    """The template is not well formed, or names something it was not given."""


def _tokens(source: str) -> list[str]:
    found, at = [], 0
    while source[at:].strip():
        match = TOKEN.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:]!r}")
        found.append(match[0].strip())
        at = match.end()
    return found


def parse_value(source: str) -> Node:
    """An expression as nested tuples: literal, name, filter, join, equal or differ."""
    tokens = _tokens(source)

    def atom() -> Node:
        if not tokens:
            raise TemplateError(f"value missing in {source!r}")
        token = tokens.pop(0)
        if token == "(":
            node = comparison()
            if not tokens or tokens.pop(0) != ")":
                raise TemplateError(f"unclosed bracket in {source!r}")
        elif token[0] in "'\"":
            node = ("literal", token[1:-1])
        elif token[0].isalpha() and "__" not in token:
            node = ("name", tuple(token.split(".")))
        else:
            raise TemplateError(f"{token!r} is not allowed in {source!r}")
        while tokens and tokens[0] == "|":
            tokens.pop(0)
            node = ("filter", tokens.pop(0) if tokens else "", node)
        return node

    def joined() -> Node:
        node = atom()
        while tokens and tokens[0] == "+":
            tokens.pop(0)
            node = ("join", node, atom())
        return node

    def comparison() -> Node:
        node = joined()
        if tokens and tokens[0] in ("==", "!="):
            node = ("equal" if tokens.pop(0) == "==" else "differ", node, joined())
        return node

    tree = comparison()
    if tokens:
        raise TemplateError(f"{tokens[0]!r} is out of place in {source!r}")
    return tree


def parse(template: str) -> list[Node]:
    """The template as a list of text, value, for, if and generation nodes."""
    root: list[Node] = []
    stack: list[tuple[str, list[Node], Any]] = [("", root, None)]
    at = 0
    for tag in TAG.finditer(template):
        if tag.start() > at:
            stack[-1][1].append(("text", template[at: tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            stack[-1][1].append(("value", parse_value(tag[1])))
            continue
        word, _, rest = tag[2].partition(" ")
        if word == "for":
            name, _, items = rest.partition(" in ")
            stack.append((word, [], (name.strip(), parse_value(items))))
        elif word == "if":
            stack.append((word, [], parse_value(rest)))
        elif word == "generation":
            stack.append((word, [], None))
        elif word == "else" and stack[-1][0] == "if":
            _, body, test = stack.pop()
            stack.append(("else", [], (test, body)))
        elif word.startswith("end") and len(stack) > 1 and stack[-1][0] in (word[3:], "else" if word == "endif" else ""):
            kind, body, extra = stack.pop()
            if kind == "else":
                node = ("if", extra[0], extra[1], body)
            elif kind == "if":
                node = ("if", extra, body, [])
            else:
                node = (kind, extra, body)
            stack[-1][1].append(node)
        else:
            raise TemplateError(f"{tag[0]!r} is out of place")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]!r} is not closed")
    if at < len(template):
        root.append(("text", template[at:]))
    return root


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """Work out every part of an expression that depends on no name."""
    if node[0] in ("literal", "name"):
        return node
    if node[0] == "filter":
        if node[1] not in filters:
            raise TemplateError(f"unknown filter {node[1]!r}")
        inner = fold(node[2], filters)
        return ("literal", filters[node[1]](inner[1])) if inner[0] == "literal" else ("filter", node[1], inner)
    left, right = fold(node[1], filters), fold(node[2], filters)
    if left[0] == right[0] == "literal":
        same = left[1] == right[1]
        return ("literal", {"join": lambda: left[1] + right[1], "equal": lambda: same, "differ": lambda: not same}[node[0]]())
    return (node[0], left, right)


def fold_body(body: list[Node], filters: Mapping[str, Callable[[str], str]]) -> list[Node]:
    """Fold expressions, choose constant branches and merge neighbouring text."""
    out: list[Node] = []
    for node in body:
        if node[0] == "value":
            value = fold(node[1], filters)
            nodes = [("text", str(value[1]))] if value[0] == "literal" else [("value", value)]
        elif node[0] == "if":
            test, yes, no = fold(node[1], filters), fold_body(node[2], filters), fold_body(node[3], filters)
            nodes = (yes if test[1] else no) if test[0] == "literal" else [("if", test, yes, no)]
        elif node[0] == "text":
            nodes = [node]
        else:
            nodes = [(node[0], node[1], fold_body(node[2], filters))]
        for new in nodes:
            if new[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + new[1])
            else:
                out.append(new)
    return out


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    kind = node[0]
    if kind == "literal":
        return lambda scope, value=node[1]: value
    if kind == "name":
        def look_up(scope: dict, path=node[1]) -> Any:
            found: Any = scope
            for part in path:
                if not isinstance(found, Mapping) or part not in found:
                    raise TemplateError(f"{'.'.join(path)!r} is not known")
                found = found[part]
            return found
        return look_up
    if kind == "filter":
        inner, apply = _value(node[2], filters), filters[node[1]]
        return lambda scope: apply(inner(scope))
    left, right = _value(node[1], filters), _value(node[2], filters)
    if kind == "join":
        return lambda scope: left(scope) + right(scope)
    return (lambda scope: left(scope) == right(scope)) if kind == "equal" else (lambda scope: left(scope) != right(scope))


def _body(body: list[Node], filters: Mapping[str, Callable[[str], str]], trained: bool) -> Callable[[dict], Iterator[Piece]]:
    parts: list[Callable[[dict], Iterator[Piece]]] = []
    for node in body:
        if node[0] == "text":
            parts.append(lambda scope, piece=(node[1], trained): iter((piece,)))
        elif node[0] == "value":
            parts.append(lambda scope, value=_value(node[1], filters): iter(((value(scope), trained),)))
        elif node[0] == "generation":
            parts.append(_body(node[2], filters, True))
        elif node[0] == "if":
            test, yes, no = _value(node[1], filters), _body(node[2], filters, trained), _body(node[3], filters, trained)
            parts.append(lambda scope, test=test, yes=yes, no=no: (yes if test(scope) else no)(scope))
        else:
            name, items = node[1]
            def loop(scope: dict, name=name, items=_value(items, filters), inner=_body(node[2], filters, trained)) -> Iterator[Piece]:
                for item in items(scope):
                    yield from inner({**scope, name: item})
            parts.append(loop)

    def render(scope: dict) -> Iterator[Piece]:
        for part in parts:
            yield from part(scope)
    return render


def compile_template(template: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> Callable[..., Iterator[Piece]]:
    """A function that takes the template's names and yields (text, whether it is trained on)."""
    known = {"upper": str.upper, "trim": str.strip, **(filters or {})}
    render = _body(fold_body(parse(template), known), known, False)
    return lambda **names: render(names)
