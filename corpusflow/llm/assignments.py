"""Extract assignments from source code and configuration embedded in arbitrary text.

Supports ``name = value``, ``name: value``, ``name := value`` and ``name => value`` with quoted,
indexed or typed names, ``<name>value</name>``, and a ``name`` or ``key`` entry followed by a
``value`` entry. A value is a concatenation of string literals, unquoted tokens and references to
previously assigned names.
"""

import re
from dataclasses import dataclass, field

_MAX_NAME_LENGTH = 120
# Bound memory use when a constant doubles with every assignment. Source spans are never truncated.
_MAX_FOLDED_LENGTH = 256

_OPERATOR_START = re.compile(r"[:=<]")
_OPERATOR = re.compile(
    r":=|=>|:[ \t]*+[\w.\[\]&]{1,40}+[ \t]++=(?!=)|(?<!:):(?![:/])|(?<![=!<>])=(?!=)"
)
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)>\s*+([^<\s]++)\s*+</\1>")
_REVERSED_NAME = re.compile(r"""[ \t]*\]?["']?([\w.-]+)""")
_OPERAND = re.compile(
    r"""[ \t]*+(?:
        [bfru]{0,2} (?: "{3}((?s:.*?))"{3} | '{3}((?s:.*?))'{3}
                      | "((?:[^"\\\n]++|\\.)*+)" | '((?:[^'\\\n]++|\\.)*+)' | `([^`]*+)` )
        | (?P<bare> (?:\$\{\w++\} | [^\s"'`,;:=&<>()\[\]{}])++ ={0,2} ) (?![(\[])
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||(?<=\s)\.(?=\s))\s*+")
_INTERPOLATION = re.compile(
    r"\$?\{\{? ?([\w.]++) ?\}\}?|%\((\w++)\)s|\$([A-Za-z_]\w*+)"
)


@dataclass(eq=False)
class Assignment:
    """An assigned name, its constant-folded value and the source spans that make up the value."""

    name: str
    value: str = ""
    quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.literals.append((start, end))
            self.value = (self.value + text[start:end])[:_MAX_FOLDED_LENGTH]

    def add_constant(self, source: "Assignment") -> None:
        self.sources.append(source)
        self.quoted |= source.quoted
        self.value = (self.value + source.value)[:_MAX_FOLDED_LENGTH]


def lex_assignments(text: str) -> list[Assignment]:
    """Return assignments in source order, propagating earlier constants into later values."""
    assignments: list[Assignment] = []
    constants: dict[str, Assignment] = {}
    consumed_ops: set[int] = set()
    pos = 0
    while candidate := _OPERATOR_START.search(text, pos):
        start, pos = candidate.span()
        if element := _ELEMENT.match(text, start):
            assignment = Assignment(element[1], quoted=True)
            _add_interpolated_string(assignment, text, *element.span(2), constants)
        elif (operator := _OPERATOR.match(text, start)) and (
            name := _name_before(text, start)
        ):
            assignment, pos = Assignment(name), operator.end()
            _add_concatenation(assignment, text, pos, constants, consumed_ops)
        else:
            continue
        if (
            assignment.name.lower() == "value"
            and assignments
            and assignments[-1].name in ("name", "key")
        ):
            assignment.name = assignments.pop().value
        constants[assignment.name] = assignment
        assignments.append(assignment)
    return assignments


def _name_before(text: str, op_start: int) -> str | None:
    name_match = _REVERSED_NAME.match(
        text[max(0, op_start - _MAX_NAME_LENGTH) : op_start][::-1]
    )
    return name_match and name_match[1][::-1].lstrip("-.")


def _add_concatenation(
    target: Assignment,
    text: str,
    pos: int,
    constants: dict[str, Assignment],
    consumed_ops: set[int],
) -> None:
    """Parse concatenated operands starting at ``pos`` and append them to ``target``.

    Each concatenation operator is consumed by the first expression that reaches it. Otherwise every
    assignment in a chain such as ``a=||b=||c=`` would rescan the rest of the chain.
    """
    while operand := _OPERAND.match(text, pos):
        names = (operand["bare"] or "").split("+")
        if operand["bare"] and all(name in constants for name in names):
            for name in names:
                target.add_constant(constants[name])
        else:
            target.quoted |= not operand["bare"]
            _add_interpolated_string(
                target, text, *operand.span(operand.lastindex), constants
            )
        concat_op = _CONCAT_OPERATOR.match(text, operand.end())
        if not concat_op or concat_op.end() in consumed_ops:
            return
        consumed_ops.add(pos := concat_op.end())


def _add_interpolated_string(
    target: Assignment,
    text: str,
    start: int,
    end: int,
    constants: dict[str, Assignment],
) -> None:
    """Append a string literal to ``target``, resolving placeholders such as ``${name}``."""
    literal_span = (start, end)
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        source = constants.get(placeholder[placeholder.lastindex])
        # A dollar sign inside a literal is more often part of a password than a variable.
        if source or not placeholder[3] or placeholder.span() == literal_span:
            target.add_literal(text, start, placeholder.start())
            start = placeholder.end()
        if source:
            target.add_constant(source)
    target.add_literal(text, start, end)
