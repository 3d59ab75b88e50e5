"""Linear-time HTML parsing into a tree of block elements and text slots."""

import re
from collections import defaultdict
from html import unescape

from corpusflow.llm.wrappers import TEXT, TextPiece, Term

# Element roles inferred from the markup. SURROUNDING marks boilerplate.
ARTICLE = "article"
MAIN = "main"
SURROUNDING = "surrounding"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
_BLOCK_TAGS = frozenset(
    """p blockquote pre ul ol li dl dt dd thead tfoot th caption figure figcaption address details
    summary fieldset hgroup head header footer nav aside menu dialog""".split()
).union(CONTAINERS, HEADINGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain main text, so their contents are skipped.
_SKIPPED_TAGS = frozenset(
    """head nav aside footer menu dialog button select noscript template svg iframe object video
    audio canvas""".split()
)
_HEAD_TAGS = frozenset("base link meta noscript template".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
    consent gdpr notice alert nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar
    widget complementary header masthead footer contentinfo copyright comment comments reply replies
    related share sharing social newsletter subscribe signup login popup modal""".split()
)
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Unclosed constructs extend to the end of the page, as in a browser.
_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z!?]|/[a-z]))++)
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s>]).*?(?:</\2\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def parse_page(html: str) -> Term:
    """Parse a page into block elements and text. Inline tags are dropped but their text is kept."""
    page = Term("page")
    stack = _OpenElements(page)
    block_idx = 0
    in_link = False
    tokens = _TOKEN.findall(_OVERLONG_CHAR_REFERENCE.sub("�", html))
    for token_idx, (text, _, closing_slash, tag, attributes) in enumerate(tokens):
        parent, tag = stack.innermost, tag.lower()
        if text:
            has_slot = parent.children and parent.children[-1].tag == TEXT
            if parent.tag not in _SKIPPED_TAGS and (has_slot or not text.isspace()):
                if not has_slot:
                    parent.children.append(Term(TEXT))
                parent.children[-1].pieces.append(
                    TextPiece(token_idx, block_idx, unescape(text), in_link)
                )
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        elif tag in _VOID_TAGS:
            block_idx += tag == "hr"
            if tag == "br" and parent.children and parent.children[-1].tag == TEXT:
                parent.children[-1].pieces.append(
                    TextPiece(token_idx, block_idx, " ", False)
                )
        elif closing_slash:
            block_idx += tag in _BLOCK_TAGS
            stack.close(tag)
        elif tag:
            if parent.tag == "head" and tag not in _HEAD_TAGS:
                stack.pop()
            name, role = _get_name_and_role(tag, attributes)
            if tag in _BLOCK_TAGS:
                block_idx += 1
                stack.close_implied(tag)
            elif role != SURROUNDING or attributes.endswith("/"):
                continue
            stack.push(Term(tag, name, role))
    return page


class _OpenElements:
    """Stack of open elements from the page root to the current element, with no depth limit."""

    def __init__(self, page: Term):
        self.innermost = page
        self._outer: list[Term] = []
        # Track open tag counts to avoid scanning the whole stack for an unmatched end tag.
        self._counts: dict[str, int] = defaultdict(int)

    def push(self, element: Term) -> None:
        if self.innermost.tag not in _SKIPPED_TAGS:
            self.innermost.children.append(element)
        self._outer.append(self.innermost)
        self.innermost = element
        self._counts[element.tag] += 1

    def pop(self) -> None:
        self._counts[self.innermost.tag] -= 1
        self.innermost = self._outer.pop()

    def close(self, tag: str) -> None:
        open_count = self._counts[tag]
        while open_count and self._counts[tag] == open_count:
            self.pop()

    def close_implied(self, tag: str) -> None:
        while (
            (open_tag := self.innermost.tag) == "p"
            or open_tag in HEADINGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.pop()


def _get_name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name (its first class or id, with digits removed) and its role."""
    if tag in _SKIPPED_TAGS or tag in ("header", "form"):
        return "", SURROUNDING
    role = tag if tag in (ARTICLE, MAIN) else ""
    if not attributes or tag in ("html", "body"):
        return "", role
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which usually repeat the heading text rather than describe the layout.
    names = [
        [word.lower() for word in _NAME_WORD.findall(name)]
        for key in (("class", "role") if tag in HEADINGS else ("class", "id", "role"))
        for name in attr_values.get(key, "").split()
    ]
    # Names such as has-sidebar or tag-social describe the page and not the element.
    ignored_prefixes = (["has"], ["with"], ["no"], ["tag"], ["category"])
    words = {
        word for name in names if name[:1] not in ignored_prefixes for word in name
    }
    if (
        words & _BOILERPLATE_KEYWORDS
        or "hidden" in attr_values
        or _HIDDEN_STYLE.search(attr_values.get("style", ""))
    ):
        role = SURROUNDING
    elif attr_values.get("role") in (ARTICLE, MAIN):
        role = attr_values["role"]
    return "-".join(names[0])[:32] if names else "", role
