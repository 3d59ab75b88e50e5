"""Extract readable text, markdown and media from HTML using built-in regex functions.

A tag is ``<`` followed by a letter, a slash or ``!``, up to the next ``>``. All repeated groups are
possessive, because Java matches other quantifiers recursively and overflows its stack on long
pages. No pattern is retried within a span where it has already failed, so unclosed tags are
handled in linear time.
"""

from corpusflow.functions.text import (
    decode_entities_sql,
    literal_sql,
    matches_sql,
    replace_sql,
    normalize_whitespace_sql,
)

# Elements rendered inline. Every other tag separates words and ends a block.
INLINE_ELEMENTS = ("a", "b", "i", "em", "strong", "span")


def _opening_tag_pattern(name: str) -> str:
    return rf"<(?i:{name})(?=[\s/>])[^>]*+>"


def _next_element_pattern(name: str) -> str:
    """Build a regex capturing the text before the next element (group 1) and its content (group 2).

    If that element is unclosed, all later ones are too, so matching stops there.
    """
    opening = _opening_tag_pattern(name)
    closing = rf"</(?i:{name})\s*+>"
    return rf"\G((?:[^<]++|(?!{opening})<)*+){opening}((?:[^<]++|(?!{closing})<)*+){closing}"


def _attribute_pattern(name: str) -> str:
    """Build a regex matching a tag's contents up to and including the given attribute.

    The value is captured in group 1 if double-quoted, or group 2 if single-quoted.
    """
    start = rf"\s(?i:{name})\s*=\s*"
    value = r"""(?:"([^">]*)"|'([^'>]*)')"""
    return rf"""(?:(?!{start})(?:"[^">]*+"|'[^'>]*+'|[^>]))*+{start}{value}"""


_TAG = r"<[A-Za-z/!][^>]*+>"
_INLINE_TAG = _opening_tag_pattern(f"/?(?:{'|'.join(INLINE_ELEMENTS)})")
_BLOCK_CONTENT = rf"(?:[^<]++|{_INLINE_TAG}|(?!{_TAG})<)*+"
# As in a browser, an unclosed comment, script or style extends to the end of the page.
_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z))"
# A "<" after the last ">" cannot open a tag. Group 1 is the text since that ">" or the prior "<".
_UNCLOSED_TAG_START = r"(\G(?!\A)[^<]*+|(?:\A|>)(?![^>]*+>)[^<]*+)<"
_LINK = rf"<[aA](?=\s){_attribute_pattern('href')}[^>]*+>((?:[^<]++|<(?!/?[aA][\s>]))*+)</[aA]\s*>"
# Group 1 captures the text before the next link; groups 5 to 7 belong to the link itself.
_NEXT_LINK = rf"\G((?:[^<]++|(?!{_LINK})(?:{_TAG}|<))*+){_LINK}"


def strip_non_content_sql(html: str) -> str:
    """Build SQL that strips comments, scripts and styles. Apply this before the other builders."""
    return replace_sql(
        replace_sql(html, _NON_CONTENT, ""), _UNCLOSED_TAG_START, "$1&lt;"
    )


def title_sql(page: str) -> str:
    """Build SQL for the text of the first ``title`` element, or null if there is none."""
    return _normalize_text_sql(
        f"get({matches_sql(page, _next_element_pattern('title'), 2)}, 0)"
    )


def content_sql(page: str, full_page: str) -> str:
    """Build SQL that selects the HTML to render, normally the first closed ``article``.

    If ``full_page`` is true or there is no article, it selects everything except the ``head``.
    """
    body = replace_sql(page, _next_element_pattern("head"), "$1")
    article = f"get({matches_sql(body, _next_element_pattern('article'), 2)}, 0)"
    return f"coalesce(if({full_page}, NULL, {article}), {body})"


def text_sql(content: str) -> str:
    """Build SQL that converts HTML to plain text with normalized whitespace."""
    spaced = replace_sql(content, f"({_BLOCK_CONTENT})(?:{_TAG})?", "$1 ")
    return _normalize_text_sql(replace_sql(spaced, _INLINE_TAG, ""))


def markdown_sql(content: str) -> str:
    """Build SQL that converts HTML to markdown headings, list items and paragraphs, with links."""
    blocks = matches_sql(content, f"(?:{_TAG})?{_BLOCK_CONTENT}")
    text_blocks = (
        f"filter({blocks}, block -> block NOT RLIKE {literal_sql(rf'\A{_TAG}\s*+\z')})"
    )
    marker = f"""CASE
        WHEN block RLIKE {literal_sql("^" + _opening_tag_pattern("h[1-6]"))}
            THEN repeat('#', CAST(substring(block, 3, 1) AS INT)) || ' '
        WHEN block RLIKE {literal_sql("^" + _opening_tag_pattern("li"))} THEN '- '
        ELSE '' END"""
    text = _normalize_text_sql(
        replace_sql(replace_sql("block", _NEXT_LINK, "$1[$7]($5$6)"), _TAG, "")
    )
    parts = f"transform({text_blocks}, block -> named_struct('marker', {marker}, 'words', {text}))"
    lines = f"transform({parts}, part -> if(part.words = '', NULL, part.marker || part.words))"
    return rf"array_join({lines}, '\n\n')"


def images_sql(page: str) -> str:
    """Build SQL for the ``src`` of every image that has one, in document order."""
    src = decode_entities_sql(_attribute_sql("tag", "src"))
    return f"transform({_image_tags_sql(page)}, tag -> {src})"


def image_descriptions_sql(page: str) -> str:
    """Build SQL for the ``alt`` text of each image in ``images_sql``, empty where missing."""
    alt_text = decode_entities_sql(_attribute_sql("tag", "alt"))
    return f"transform({_image_tags_sql(page)}, tag -> {alt_text})"


def favicon_sql(page: str) -> str:
    """Build SQL for the ``href`` of the first ``link`` with the ``rel`` token ``icon``, or null."""
    is_icon = (
        f"array_contains(split(lower({_attribute_sql('tag', 'rel')}), ' '), 'icon')"
    )
    icons = (
        f"filter({matches_sql(page, _opening_tag_pattern('link'))}, tag -> {is_icon})"
    )
    has_href = f"tag RLIKE {literal_sql('^' + _attribute_pattern('href'))}"
    href = decode_entities_sql(_attribute_sql("tag", "href"))
    return f"get(transform({icons}, tag -> if({has_href}, {href}, NULL)), 0)"


def _image_tags_sql(page: str) -> str:
    tags = matches_sql(page, _opening_tag_pattern("img"))
    return f"filter({tags}, tag -> {_attribute_sql('tag', 'src')} != '')"


def _attribute_sql(tag: str, name: str) -> str:
    """Build SQL for an attribute's raw value, or an empty string if it is missing."""
    return replace_sql(tag, rf"(?s)\A(?:{_attribute_pattern(name)})?.*", "$1$2")


def _normalize_text_sql(text: str) -> str:
    return normalize_whitespace_sql(decode_entities_sql(text))
