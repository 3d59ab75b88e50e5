"""Detect and mask credentials in documents.

Three regular expressions match recognizable secrets. Assignments are also lexed to find literals
that flow into a sensitive variable, either directly or through other variables.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from corpusflow.llm.assignments import Assignment, lex_assignments
from corpusflow.llm.frames import batched_udf, valid_utf8_or_empty

# Regex for each kind of finding. The capture group, if present, is the secret value.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
KINDS = (*PATTERNS, "literal")
MIN_SECRET_LENGTH = 6

# Confidence that a word in a name, or two adjacent words concatenated, indicates a secret.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        """password passwd pwd passphrase passcode secret token credential credentials apikey
        accesskey accountkey privatekey secretkey signingkey encryptionkey masterkey authkey
        licensekey sessionkey""".split(),
        1.0,
    ),
    **dict.fromkeys("pass pw auth authorization bearer".split(), 0.8),
    **dict.fromkeys("key salt".split(), 0.55),
}
# Names ending in these words hold metadata about a secret rather than the secret itself.
_METADATA_WORDS = frozenset(
    """count dir endpoint env expires expiry field file format header hint id label length limit
    method mode name path policy prefix prompt size timeout ttl type uri url""".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|(?:your|insert|enter|replace)[ _-].*"
    r"|change_?me|example|placeholder|redacted|required|optional|undefined|string",
    re.IGNORECASE,
)
_IDENTIFIER = re.compile(r"[^\W\d](?:[^\W\d]|[.-])*[!?]*")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")
]
_HEX_DIGITS = bytes(value in b"0123456789abcdef" for value in range(256))

_FINDINGS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,secret_start:long,score:double>>"
)


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. The secret begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    score: float


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset and then by ``KINDS`` order.

    Pattern matches score 1, and matches of the same pattern never overlap. A ``literal`` is
    reported if it scores at least ``min_score``, even if a pattern also matched it. Null and empty
    texts have no findings.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(doc, min_score) for doc in texts.to_pylist()], arrow_type
        )

    return docs.withColumn(
        "secrets", batched_udf(scan_batch, _FINDINGS_SCHEMA)(valid_utf8_or_empty(text))
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``mask``, merging overlapping secrets.

    Variable names, null texts and all rows are preserved.
    """

    def mask_text(content: str) -> str:
        parts, position = [], 0
        findings = find_secrets(content, min_score)
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in findings
        ):
            if start >= position:
                parts += [content[position:start], mask]
            position = max(position, end)
        return "".join([*parts, content[position:]])

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(mask_text, texts.to_pylist()), pa.string())

    masked_text = batched_udf(mask_batch, "string")(valid_utf8_or_empty(text))
    return docs.withColumn(text, when(col(text).isNotNull(), masked_text))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text."""
    # These prechecks are much faster than the full searches and let most texts skip them.
    may_have_assignment = "=" in text or ":" in text or "</" in text
    has_hex = b"\x01" * 24 in text.encode().translate(_HEX_DIGITS)
    findings = [
        Finding(kind, *match.span(), match.start(match.lastindex or 0), 1.0)
        for kind, may_match in {
            "assign": may_have_assignment,
            "access": True,
            "hex": has_hex,
        }.items()
        if may_match
        for match in PATTERNS[kind].finditer(text)
        if len(match[match.lastindex or 0]) >= MIN_SECRET_LENGTH
    ]
    if may_have_assignment:
        findings += {
            finding for finding in _score_literals(text) if finding.score >= min_score
        }
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _score_literals(text: str) -> Iterator[Finding]:
    """Score each literal by the most sensitive assignment it flows into."""
    inherited_scores: dict[Assignment, float] = {}
    for assignment in reversed(lex_assignments(text)):
        direct_score = _name_score(assignment.name) * _value_score(assignment)
        if score := max(direct_score, inherited_scores.get(assignment, 0.0)):
            for source in assignment.sources:
                inherited_scores[source] = max(inherited_scores.get(source, 0.0), score)
            for start, end in assignment.literals:
                yield Finding("literal", start, end, start, score)


def _name_score(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    terms = [*words, *(first + second for first, second in pairwise(words))]
    return max(_SENSITIVE_WORDS.get(term, 0.0) for term in terms)


def _value_score(assignment: Assignment) -> float:
    """Score how likely a value is to be a real secret from its length and character variety."""
    value = assignment.value
    if len(value) < MIN_SECRET_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if not assignment.quoted and _IDENTIFIER.fullmatch(value):
        return 0.3
    num_char_classes = sum(
        bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES
    )
    return min(1.0, 0.5 + 0.1 * num_char_classes + len(value) / 100)
