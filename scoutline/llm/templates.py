"""A small, sandboxed template language, compiled to Python closures.

Text stands for itself. ``{{ expression }}`` prints a value, ``{% for x in list %}``
... ``{% endfor %}`` repeats, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% endif %}``
choose, and ``{% generation %}`` ... ``{% endgeneration %}`` marks what a model should learn
to write. A dash inside a tag, as in ``{%- x -%}``, drops white space on that side.
Expressions know strings, integers, true, false, names, ``name.field``, ``==``, ``!=``, ``+``,
``not``, ``and``, ``or``, brackets and ``value | filter``. Fields are looked up in dictionaries
only and filters in a given table, so a template reaches nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_TAG = re.compile(r"(\s*)\{([%{])-|\{([%{])")
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(==|!=|[.|+()])|([A-Za-z_]\w*))""")
_ESCAPED = {"n": "\n", "t": "\t"}

#: A piece of output, and whether it lies inside a generation block.
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template is not well formed, or uses what is not there."""


def _split(source: str) -> Iterator[tuple[str, str]]:
    """``("text" | "print" | "tag", content)`` in order."""
    at = 0
    while found := _TAG.search(source, at):
        mark = found[2] or found[3]
        end = source.find("}}" if mark == "{" else "%}", found.end())
        if end < 0:
            raise TemplateError(f"unclosed tag at {found.start()}")
        yield "text", source[at : found.start()]
        content = source[found.end() : end]
        yield "print" if mark == "{" else "tag", content.removesuffix("-").strip()
        at = end + 2
        if content.endswith("-"):
            at += len(source[at:]) - len(source[at:].lstrip())
    yield "text", source[at:]


class _Expression:
    """Recursive descent over one expression; ``tree`` is made of tuples."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.tokens, at = [], 0
        while source[at:].strip():
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tokens.append((0, ""))
        self.filters = filters
        self.tree = self._binary(0)
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")

    def _take(self, *words: str) -> str | None:
        if self.tokens[0][0] in (3, 4) and self.tokens[0][1] in words:
            return self.tokens.pop(0)[1]
        return None

    def _binary(self, level: int) -> tuple:
        operators = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(operators):
            return self._filtered()
        if level == 2 and self._take("not"):
            return ("not", self._binary(2))
        left = self._binary(level + 1)
        while operator := self._take(*operators[level]):
            left = (operator, left, self._binary(level + 1))
        return left

    def _filtered(self) -> tuple:
        kind, word = self.tokens.pop(0)
        if kind == 1:
            value = ("constant", re.sub(r"\\(.)", lambda m: _ESCAPED.get(m[1], m[1]), word[1:-1], flags=re.S))
        elif kind == 2:
            value = ("constant", int(word))
        elif word == "(":
            value = self._binary(0)
            if not self._take(")"):
                raise TemplateError("missing )")
        elif kind == 4:
            value = ("constant", word == "true") if word in ("true", "false") else ("name", word)
        else:
            raise TemplateError(f"unexpected {word!r}")
        while operator := self._take(".", "|"):
            word = self.tokens.pop(0)[1]
            if operator == "|" and word not in self.filters:
                raise TemplateError(f"no filter {word!r}")
            value = ("field" if operator == "." else "filter", value, word)
        return value


def _calculate(operator: str, a, b):
    if operator == "+":
        return a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}"
    return (a == b) if operator == "==" else (a != b)


def fold(tree: tuple, filters: dict[str, Callable]) -> tuple:
    """The expression with every part that needs no variable worked out."""
    kind, *parts = tree
    if kind in ("constant", "name"):
        return tree
    parts = [fold(p, filters) if isinstance(p, tuple) else p for p in parts]
    fixed = [p[1] for p in parts if isinstance(p, tuple) and p[0] == "constant"]
    if kind in ("+", "==", "!=") and len(fixed) == 2:
        return ("constant", _calculate(kind, *fixed))
    if kind == "not" and fixed:
        return ("constant", not fixed[0])
    if kind == "filter" and fixed:
        return ("constant", filters[parts[1]](str(fixed[0])))
    if kind in ("and", "or") and parts[0][0] == "constant":
        return parts[1] if bool(parts[0][1]) == (kind == "and") else parts[0]
    return (kind, *parts)


def _field(value, name: str):
    if not isinstance(value, dict) or name not in value:
        raise TemplateError(f"no field {name!r}")
    return value[name]


def _name(scope: dict, name: str):
    if name not in scope:
        raise TemplateError(f"no name {name!r}")
    return scope[name]


def _closure(tree: tuple, filters: dict[str, Callable]) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "constant":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: _name(scope, parts[0])
    first = _closure(parts[0], filters)
    if kind == "field":
        return lambda scope: _field(first(scope), parts[1])
    if kind == "filter":
        use = filters[parts[1]]
        return lambda scope: use(str(first(scope)))
    if kind == "not":
        return lambda scope: not first(scope)
    second = _closure(parts[1], filters)
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    return lambda scope: _calculate(kind, first(scope), second(scope))


class Template:
    """A compiled template; ``pieces`` renders it lazily, ``tree`` is its folded syntax tree."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]] | None = None):
        self.filters = filters or {}
        self.parts = list(_split(source))
        self.tree, end = self._block(())
        if end:
            raise TemplateError(f"unexpected {end!r}")
        self.run = self._compile(self.tree)

    def _expression(self, source: str) -> tuple:
        return fold(_Expression(source, self.filters).tree, self.filters)

    def _block(self, ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes: list[tuple] = []
        while self.parts:
            kind, content = self.parts.pop(0)
            if kind == "print":
                value = self._expression(content)
                kind, content = ("text", str(value[1])) if value[0] == "constant" else ("print", value)
            if kind == "text":
                if nodes and nodes[-1][0] == "text":
                    nodes[-1] = ("text", nodes[-1][1] + content)
                elif content:
                    nodes.append(("text", content))
                continue
            if kind == "print":
                nodes.append((kind, content))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return nodes, content
            if word == "generation":
                nodes.append((word, self._block(("endgeneration",))[0]))
            elif word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest)):
                nodes.append((word, m[1], self._expression(m[2]), self._block(("endfor",))[0]))
            elif word == "if":
                nodes += self._choice(rest)
            else:
                raise TemplateError(f"unknown tag {content!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def _choice(self, test: str) -> list[tuple]:
        condition = self._expression(test)
        then, end = self._block(("elif", "else", "endif"))
        word, _, rest = end.partition(" ")
        other = self._choice(rest) if word == "elif" else self._block(("endif",))[0] if word == "else" else []
        if condition[0] == "constant":
            return then if condition[1] else other
        return [("if", condition, then, other)]

    def _compile(self, nodes: list[tuple]) -> Callable[[dict, bool], Iterator[Piece]]:
        steps = [self._step(*node) for node in nodes]

        def run(scope: dict, marked: bool) -> Iterator[Piece]:
            for step in steps:
                yield from step(scope, marked)

        return run

    def _step(self, kind: str, *parts) -> Callable[[dict, bool], Iterator[Piece]]:
        if kind == "text":
            return lambda scope, marked: iter([(parts[0], marked)])
        if kind == "generation":
            inner = self._compile(parts[0])
            return lambda scope, marked: inner(scope, True)
        value = _closure(parts[1] if kind == "for" else parts[0], self.filters)
        if kind == "print":
            return lambda scope, marked: iter([(str(value(scope)), marked)])
        if kind == "if":
            then, other = self._compile(parts[1]), self._compile(parts[2])
            return lambda scope, marked: (then if value(scope) else other)(scope, marked)
        body = self._compile(parts[2])

        def loop(scope: dict, marked: bool) -> Iterator[Piece]:
            for i, item in enumerate(value(scope)):
                yield from body(scope | {parts[0]: item, "loop": {"index0": i, "first": i == 0}}, marked)

        return loop

    def pieces(self, **values) -> Iterator[Piece]:
        return self.run(values, False)
