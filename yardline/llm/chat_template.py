"""A small template language for conversations, compiled to Python closures.

    {% for message in messages %}<|turn|>{{ message.role }}
    {% if message.role == "assistant" %}{% generation %}{{ message.text }}{% endgeneration %}
    {% else %}{{ message.text }}{% endif %}<|end|>
    {% endfor %}

A template has text, ``{{ expression }}``, ``{% if %}`` with ``elif`` and
``else``, one kind of loop (``for NAME in messages``) and ``{% generation %}``,
which marks what a model is trained to write. Expressions have string and
number literals, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, parentheses,
and the fields ``NAME.role``, ``NAME.text``, ``loop.first``, ``loop.last`` and
``loop.index``. There are no calls, no other attributes and no way to reach
Python, so templates from outside are safe to run.

Compiling parses the template into a tree, folds constant parts, and returns a
generator of (text, is_generation) pieces that reads messages one at a time,
so a conversation of any length is rendered in constant memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

TAG = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)
WORD = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|(==|!=|[+().])|([A-Za-z_]\w*))""", re.S)
FIELDS = {"message": ("role", "text"), "loop": ("first", "last", "index")}
ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template isn't in the language."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    owner: str
    name: str


@dataclass(frozen=True)
class Operation:
    operator: str
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Choice:
    test: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


APPLY: dict[str, Callable] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}",
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


class _Expression:
    """Reads one expression, from the loosest operator to the tightest."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str, message_name: str | None):
        self.message_name = message_name
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = WORD.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.words.append(found)
            at = found.end()
        self.at = 0

    def parse(self):
        value = self.level(0)
        if self.at != len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at][0].strip()!r}")
        return value

    def next_is(self, *wanted: str) -> str | None:
        if self.at < len(self.words) and (word := self.words[self.at][3] or self.words[self.at][4]) in wanted:
            self.at += 1
            return word
        return None

    def level(self, n: int):
        if n == len(self.LEVELS):
            return self.single()
        left = self.level(n + 1)
        while operator := self.next_is(*self.LEVELS[n]):
            left = _folded(operator, left, self.level(n + 1))
        return left

    def single(self):
        if self.next_is("not"):
            return _folded("not", self.single())
        if self.next_is("("):
            value = self.level(0)
            if not self.next_is(")"):
                raise TemplateError("a parenthesis isn't closed")
            return value
        if self.at == len(self.words):
            raise TemplateError("an expression ends too early")
        text, number, _, name = self.words[self.at].groups()
        self.at += 1
        if text:
            return Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if number:
            return Constant(int(number))
        owner = "message" if name == self.message_name else "loop" if name == "loop" and self.message_name else None
        if owner and self.next_is(".") and (field := self.next_is(*FIELDS[owner])):
            return Field(owner, field)
        raise TemplateError(f"unknown name {name!r}")


def _folded(operator: str, *operands):
    if all(isinstance(o, Constant) for o in operands):
        return Constant(APPLY[operator](*(o.value for o in operands)))
    return Operation(operator, operands)


def parse(template: str) -> tuple:
    """The template as a tree, with constant expressions, choices and neighbouring texts folded."""
    tokens: list[tuple[str, str]] = []
    at = 0
    for found in TAG.finditer(template):
        tokens += [("text", template[at : found.start()]), ("tag", found[1]) if found[1] is not None else ("value", found[2])]
        at = found.end()
    tokens.append(("text", template[at:]))
    tokens.reverse()
    body, end = _body(tokens, None, False)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return body


def _body(tokens: list, name: str | None, generating: bool) -> tuple[tuple, str]:
    """Nodes up to a tag that ends them, and that tag."""
    nodes: list = []
    while tokens:
        kind, source = tokens.pop()
        if kind == "text":
            nodes.append(Output(Constant(source)))
        elif kind == "value":
            nodes.append(Output(_Expression(source, name).parse()))
        elif source.startswith("if "):
            nodes += _choice(source[3:], tokens, name, generating)
        elif found := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+messages", source):
            if name or found[1] == "loop":
                raise TemplateError("a loop can't stand in another or be named loop")
            nodes.append(Loop(_until("endfor", tokens, found[1], generating)))
        elif source == "generation" and not generating:
            nodes.append(Generation(_until("endgeneration", tokens, name, True)))
        else:
            return _joined(nodes), source
    return _joined(nodes), ""


def _until(end: str, tokens: list, name: str | None, generating: bool) -> tuple:
    body, found = _body(tokens, name, generating)
    if found != end:
        raise TemplateError(f"expected {end!r}, not {found!r}")
    return body


def _choice(test: str, tokens: list, name: str | None, generating: bool) -> tuple:
    condition = _Expression(test, name).parse()
    then, end = _body(tokens, name, generating)
    otherwise: tuple = ()
    if end.startswith("elif "):
        otherwise = _choice(end[5:], tokens, name, generating)
    elif end == "else":
        otherwise = _until("endif", tokens, name, generating)
    elif end != "endif":
        raise TemplateError(f"expected 'endif', not {end!r}")
    if isinstance(condition, Constant):
        return then if condition.value else otherwise
    return (Choice(condition, then, otherwise),)


def _joined(nodes: list) -> tuple:
    joined: list = []
    for node in nodes:
        if isinstance(node, Output) and isinstance(node.value, Constant):
            text = str(node.value.value)
            if joined and isinstance(joined[-1], Output) and isinstance(joined[-1].value, Constant):
                joined[-1] = Output(Constant(joined[-1].value.value + text))
            elif text:
                joined.append(Output(Constant(text)))
        else:
            joined.append(node)
    return tuple(joined)


Pieces = Iterator[tuple[str, bool]]
Scope = dict[str, dict[str, Any]]


def _value(node) -> Callable[[Scope], Any]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Field):
        return lambda scope: scope[node.owner][node.name]
    operands = [_value(o) for o in node.operands]
    if node.operator in ("and", "or"):
        left, right = operands
        return (lambda s: left(s) and right(s)) if node.operator == "and" else (lambda s: left(s) or right(s))
    apply = APPLY[node.operator]
    return lambda scope: apply(*(o(scope) for o in operands))


def _writer(nodes: tuple, generating: bool = False) -> Callable[[Scope, Iterable], Pieces]:
    writers = [_node_writer(node, generating) for node in nodes]

    def write(scope: Scope, messages: Iterable) -> Pieces:
        for writer in writers:
            yield from writer(scope, messages)

    return write


def _node_writer(node, generating: bool) -> Callable[[Scope, Iterable], Pieces]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope, messages: iter(((str(value(scope)), generating),))
    if isinstance(node, Generation):
        return _writer(node.body, True)
    if isinstance(node, Choice):
        test, then, otherwise = _value(node.test), _writer(node.then, generating), _writer(node.otherwise, generating)
        return lambda scope, messages: (then if test(scope) else otherwise)(scope, messages)
    body = _writer(node.body, generating)

    def loop(scope: Scope, messages: Iterable) -> Pieces:
        messages = iter(messages)
        message = next(messages, None)
        index = 1
        while message is not None:
            following = next(messages, None)
            place = {"first": index == 1, "last": following is None, "index": index}
            yield from body({"message": message, "loop": place}, ())
            message, index = following, index + 1

    return loop


def compile_template(template: str) -> Callable[[Iterable[dict[str, str]]], Pieces]:
    """A function from messages (with ``role`` and ``text``) to pieces of text, each with its generation mark.

    Messages are read once, so a template can loop over them once.
    """
    write = _writer(parse(template))
    return lambda messages: write({}, messages)
