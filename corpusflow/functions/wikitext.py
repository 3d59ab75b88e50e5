"""Convert wiki markup to plain text.

Implemented as an Arrow UDF because no built-in expression can parse arbitrarily nested templates
and links in one pass. Malformed markup, such as thousands of unclosed delimiters, adds no scans.
"""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import StringType

from corpusflow.functions.batches import sliced_udf

_COMMENT = re.compile(r"<!--.*?-->", re.DOTALL)
_EMPTY_FOOTNOTE = re.compile(r"<ref(?:\s[^<>]*)?/>", re.IGNORECASE)
_FOOTNOTE_START = re.compile(r"<ref(?:\s[^<>]*)?>", re.IGNORECASE)
_FOOTNOTE_END = re.compile(r"</ref\s*>", re.IGNORECASE)
_BRACES = re.compile(r"(\{\{+|\}\}+)")
_BRACKETS = re.compile(r"(\[\[|\]\])")
_HIDDEN_LINK = re.compile(r"(?:file|image|category):", re.IGNORECASE)
_EXTERNAL_LINK = re.compile(r"\[https?://[^\s\]]*+\s*+([^\]]*)\]")
_TAG = re.compile(r"</?[A-Za-z][^>]*>")
_EMPHASIS = re.compile(r"''+")
# Require the semicolon so that "&copy=2" in a bare URL is not treated as an entity.
_ENTITY = re.compile(r"&(?:#[0-9]{1,20};|#[xX][0-9a-fA-F]{1,20};|(\w++;))")

# Line patterns anchor on the preceding newline, which is much faster to search for than "^".
_TABLE_FRAME = re.compile(r"\n(?:\{\||\|[-}]).*")
_TABLE_CELLS = re.compile(r"\n(?:\|\+|[|!])(.*)")
_LIST_MARKERS = re.compile(r"\n[*#:;]+")
_HEADING = re.compile(r"\n=++(.*[^=\n])=++[^\S\n]*+(?=\n|\Z)")


def markup_to_text(markup: Column | str) -> Column:
    """Convert a wiki markup column to single-spaced plain text; null becomes an empty string."""

    @sliced_udf(StringType())
    def strip_wiki_markup(batch: pa.Array) -> pa.Array:
        return pa.array(
            [strip_wikitext(text) for text in batch.to_pylist()], pa.string()
        )

    # Mark as nondeterministic so Catalyst does not inline the UDF into filters and run it twice.
    return strip_wiki_markup.asNondeterministic()(markup)


def strip_wikitext(markup: str | None) -> str:
    """Strip wiki markup from one string. Unclosed delimiters are kept as literal text."""
    if not markup:
        return ""
    text = _replace_up_to_last_closer(_COMMENT, "", markup, closer="-->")
    text = _resolve_links(_drop_templates(_drop_footnotes(text)))
    text = _replace_up_to_last_closer(_EXTERNAL_LINK, r"\1", text, closer="]")
    text = _EMPHASIS.sub("", _replace_up_to_last_closer(_TAG, "", text, closer=">"))
    text = _TABLE_FRAME.sub("\n", "\n" + text)
    text = _TABLE_CELLS.sub(
        lambda row: "\n " + row[1].replace("||", " ").replace("!!", " "), text
    )
    text = _HEADING.sub(r"\n\1", _LIST_MARKERS.sub("\n", text))
    return " ".join(_ENTITY.sub(_decode_entity, text).split())


def _decode_entity(entity: re.Match) -> str:
    return html5.get(entity[1], entity[0]) if entity[1] else html.unescape(entity[0])


def _replace_up_to_last_closer(
    pattern: re.Pattern, replacement: str, text: str, closer: str
) -> str:
    """Replace matches only up to the last ``closer``, so unclosed delimiters cause no rescans."""
    head, last_closer, tail = text.rpartition(closer)
    return pattern.sub(replacement, head + last_closer) + tail


def _drop_footnotes(text: str) -> str:
    *parts, tail = _FOOTNOTE_END.split(_EMPTY_FOOTNOTE.sub("", text))
    return "".join(_FOOTNOTE_START.split(part, maxsplit=1)[0] for part in parts) + tail


def _drop_templates(text: str) -> str:
    """Remove ``{{templates}}`` and ``{{{parameters}}}``, matching the innermost braces first."""
    first, *rest = _BRACES.split(text)
    parts, open_stack = [first], []
    for braces, trailing_text in zip(rest[::2], rest[1::2]):
        if braces[0] == "{":
            open_stack.append(len(parts))
        while braces.startswith("}}") and open_stack:
            open_braces = parts[open_stack[-1]]
            num_matched = min(len(open_braces), len(braces), 3)
            parts[open_stack[-1] :] = [open_braces[num_matched:]]
            braces = braces[num_matched:]
            if len(open_braces) - num_matched < 2:
                open_stack.pop()
        parts += (braces, trailing_text)
    return "".join(parts)


def _resolve_links(text: str) -> str:
    """Replace ``[[links]]`` with their display text, innermost first."""
    first, *rest = _BRACKETS.split(text)
    parts, open_stack = [first], []
    for token, trailing_text in zip(rest[::2], rest[1::2]):
        if token == "[[":
            open_stack.append(len(parts))
        elif open_stack:
            start = open_stack.pop()
            link = "".join(parts[start + 1 :])
            del parts[start:]
            token = "" if _HIDDEN_LINK.match(link) else link.split("|", 1)[-1]
        parts += (token, trailing_text)
    return "".join(parts)
