"""Tokenization, whitespace normalization and HTML entity decoding using built-in expressions."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# A term is a maximal run of Unicode letters and digits.
_TERM = r"[\p{L}\p{N}]+"

# Unicode whitespace and the separators U+001C to U+001F. A single space needs no replacement.
_WHITE_SPACE = r"(?U)[\s\x1c-\x1f](?:[\s\x1c-\x1f]+|(?<! ))"

# HTML5 named entities, plus the numeric references it decodes as Windows-1252. Spark map lookups
# are linear scans, so the entities are sorted by character, which puts the common ones early.
_ENTITY_NAMES = [f"&{name}" for name in html5 if name.endswith(";")]
_ENTITY_NAMES += [f"&#{number};" for number in range(0x80, 0xA0)]
_ENTITIES = {
    name: html.unescape(name) for name in sorted(_ENTITY_NAMES, key=html.unescape)
}
_COMMON_ENTITIES = ("&amp;", "&lt;", "&gt;", "&quot;", "&nbsp;")


def literal_sql(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_sql(text: str, pattern: str, replacement: str) -> str:
    """Build SQL that replaces every match of a Java regex."""
    return f"regexp_replace({text}, {literal_sql(pattern)}, {literal_sql(replacement)})"


def matches_sql(text: str, pattern: str, group: int = 0) -> str:
    """Build SQL that extracts one group from every match of a Java regex into an array."""
    return f"regexp_extract_all({text}, {literal_sql(pattern)}, {group})"


def terms_sql(text: str) -> str:
    """Build SQL that tokenizes text into lowercase terms, preserving order and duplicates.

    Null input produces an empty array.
    """
    tokens = matches_sql(f"coalesce({text}, '')", _TERM)
    return f"transform({tokens}, found_term -> lower(found_term))"


def term_set_sql(text: str) -> str:
    """Build SQL for a query's sorted, distinct terms, so that equivalent queries compare equal."""
    return f"sort_array(array_distinct({terms_sql(text)}))"


def terms(column: str) -> Column:
    """Apply ``terms_sql`` to the named column."""
    return expr(terms_sql(f"`{column}`"))


def term_set(column: str) -> Column:
    """Apply ``term_set_sql`` to the named column."""
    return expr(term_set_sql(f"`{column}`"))


def has_terms(column: str) -> Column:
    """Check whether the text contains at least one term."""
    return col(column).rlike(_TERM)


def normalize_whitespace_sql(text: str) -> str:
    """Build SQL that collapses each run of whitespace to one space and trims both ends."""
    return f"trim({replace_sql(text, _WHITE_SPACE, ' ')})"


def decode_entities_sql(text: str) -> str:
    """Build SQL that decodes ``&name;``, ``&#10;`` and ``&#xA;`` once, leaving unknown entities."""
    entities_json = literal_sql(json.dumps(_ENTITIES, separators=(",", ":")))
    digits = "lpad(regexp_extract(piece, '[0-9a-fA-F]+', 0), 8, '0')"
    code_point = f"""CASE
        WHEN piece RLIKE '^&#[0-9]{{1,8}};' THEN CAST({digits} AS BIGINT)
        WHEN piece RLIKE '^&#[xX][0-9a-fA-F]{{1,8}};' THEN CAST(conv({digits}, 16, 10) AS BIGINT)
        END"""
    decoded_numeric = f"""transform(array({code_point}), point -> CASE
        WHEN point > 0 AND point < {0xD800} OR point > {0xDFFF} AND point <= {0x10FFFF}
        THEN decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32') END)[0]"""
    common_cases = " ".join(
        f"WHEN '{name}' THEN '{_ENTITIES[name]}'" for name in _COMMON_ENTITIES
    )
    lookup = f"from_json({entities_json}, 'map<string, string>')[piece]"
    decoded = f"CASE piece {common_cases} ELSE coalesce({lookup}, {decoded_numeric}, piece) END"
    tokens = matches_sql(text, r"[^&]+|&(?:#?\w+;)?")
    return f"array_join(transform({tokens}, piece -> if(piece LIKE '&%;', {decoded}, piece)), '')"
