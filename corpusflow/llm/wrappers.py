"""Wrapper induction: infer union-free regular expressions that describe a site's pages.

A single page serves as the initial expression, or *wrapper*, which is generalised by aligning it
with further pages (Crescenzi, Mecca and Merialdo, 2001). A text mismatch turns a constant into a
data field. A tag mismatch is resolved as another iteration of a repeated group or as an optional
term, whichever costs less. Pages can be nested arbitrarily deeply, so all traversals are iterative.
"""

import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, groupby, islice
from typing import NamedTuple

TEXT = "#text"

# Longer child lists are collapsed or, with many distinct labels, matched by label without aligning.
_MAX_SIBLINGS = 32
# Unnamed elements with these tags are used for page layout, so only a long run counts as a list.
_LAYOUT_TAGS = frozenset("div section table tr td".split())
_MIN_LAYOUT_RUN = 6
# Alignment penalties, relative to a cost of 1 for making a term optional.
_NEW_TERM = 1.5
_NEW_GROUP = 1.2
_OTHER_CONTENT = 0.6


class TextPiece(NamedTuple):
    """Text between two tags, with its position in the page and its containing block."""

    order: int
    block: int
    text: str
    linked: bool


@dataclass(eq=False)
class Term:
    """A wrapper node: either text, or an element with an expression for its content.

    Consecutive ``repeated`` terms form one group as long as each is ``joined`` to its predecessor.
    ``constant`` is the checksum of the text if it was identical on all of the term's ``pages``.
    """

    tag: str
    name: str = ""
    role: str = ""
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    pages: int = 0
    characters: int = 0
    linked: int = 0
    constant: int | None = None
    children: list["Term"] = field(default_factory=list)
    pieces: list[TextPiece] = field(default_factory=list)

    @property
    def label(self) -> tuple[str, str, str]:
        """The key on which terms are matched."""
        return self.tag, self.name, self.role

    @cached_property
    def keyed_children(self) -> dict[tuple, "Term"]:
        """Index of a child list that is too long to align. Once indexed, the list is append-only."""
        return dict(zip(_sibling_keys(self.children), self.children))

    def terms(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def structure(self) -> int:
        """Return a structural hash of the expression that ignores its text."""
        shape = [
            (term.tag, term.name, term.role, len(term.children))
            for term in self.terms()
        ]
        return int.from_bytes(
            hashlib.blake2b(repr(shape).encode(), digest_size=7).digest()
        )

    def pattern(self) -> str:
        """The content as an expression, such as ``<h1>#text</h1>(<p>#text</p>)+``."""
        rendered: dict[Term, str] = {}
        for term in reversed(self.terms()):
            parts = []
            for child, next_child in zip(term.children, [*term.children[1:], None]):
                open_tag = f"{child.tag}.{child.name}" if child.name else child.tag
                part = (
                    TEXT
                    if child.tag == TEXT
                    else f"<{open_tag}>{rendered.pop(child)}</{child.tag}>"
                )
                starts_group = child.repeated and not child.joined
                ends_group = child.repeated and not (next_child and next_child.joined)
                parts += [
                    "(" * starts_group,
                    f"({part})?" if child.optional else part,
                    ")+" * ends_group,
                ]
            rendered[term] = "".join(parts)
        return rendered[self]

    def to_json(self) -> str:
        """Serialize the wrapper as a flat JSON list of its ``terms``, omitting page text."""

        def to_record(term: Term) -> list:
            flags = [int(flag) for flag in (term.optional, term.repeated, term.joined)]
            stats = [term.pages, term.characters, term.linked, term.constant]
            return [*term.label, *flags, *stats, len(term.children)]

        return json.dumps(
            [to_record(term) for term in self.terms()], separators=(",", ":")
        )

    @staticmethod
    def from_json(text: str) -> "Term":
        """Deserialize a wrapper from the output of ``to_json``."""
        records = json.loads(text)
        terms = [Term(*record[:-1]) for record in records]
        remaining = iter(terms[1:])
        for term, record in zip(terms, records):
            term.children += islice(remaining, record[-1])
        return terms[0]


# A merge generator. Each nested (term, sample) pair it yields must be merged before it resumes.
_MergeSteps = Iterator[tuple[Term, Term]]


def build_page_wrapper(page: Term) -> Term:
    """Convert a parsed page into a single-page wrapper, collapsing lists into repeated groups."""
    for term in reversed(page.terms()):
        if len(term.children) > 1:
            _run_merge(_fold_runs(term))
    for term in page.terms():
        term.pages = 1
        if term.pieces:
            text = "".join([piece.text for piece in term.pieces]).strip()
            term.characters, term.constant = len(text), zlib.crc32(text.encode())
            term.linked = sum(
                [len(piece.text) for piece in term.pieces if piece.linked]
            )
    return page


def generalise(wrapper: Term, sample: Term) -> None:
    """Extend the wrapper in place to match the sample, losing no terms. Consumes the sample."""
    _run_merge(_merge_sample(wrapper, sample))


def matching_children(term: Term, samples: list[Term]) -> list[Term | None]:
    """Return the matching child of ``term`` for each sample, or None if it is unmatched."""
    if len(term.children) > _MAX_SIBLINGS:
        return [term.keyed_children.get(key) for key in _sibling_keys(samples)]
    return [
        None if pos is None else term.children[pos]
        for pos in align(term.children, samples)
    ]


def align(terms: list[Term], samples: list[Term]) -> list[int | None]:
    """Return each sample's term index in the minimum-cost alignment, or None if it is unmatched."""
    labels = [term.label for term in terms]
    if labels == [sample.label for sample in samples]:
        return list(range(len(terms)))
    required_counts = list(accumulate((not term.optional for term in terms), initial=0))

    def transition_cost(prev: int, target: int) -> float:
        if target > prev:
            return required_counts[target] - required_counts[prev + 1]
        in_group = terms[target].repeated and all(
            term.joined for term in terms[target + 1 : prev + 1]
        )
        return 0 if in_group else _NEW_GROUP + 0.2 * (prev - target)

    # Map the last matched term index to its minimum cost and path (a linked list of matches).
    best: dict[int, tuple] = {-1: (0, None)}
    for sample in samples:
        next_best = {
            prev: (cost + _NEW_TERM, (None, path))
            for prev, (cost, path) in best.items()
        }
        for target in (
            index for index, label in enumerate(labels) if label == sample.label
        ):
            mismatch_cost = (
                0 if _matches_first_child(terms[target], sample) else _OTHER_CONTENT
            )
            for prev, (cost, path) in best.items():
                cost += transition_cost(prev, target) + mismatch_cost
                if target not in next_best or cost < next_best[target][0]:
                    next_best[target] = (cost, (target, path))
        best = next_best
    path = best[
        min(best, key=lambda prev: best[prev][0] + transition_cost(prev, len(terms)))
    ][1]
    matches = []
    while path:
        match, path = path
        matches.append(match)
    return matches[::-1]


def _sibling_keys(siblings: list[Term]) -> Iterator[tuple]:
    """Yield each term's label and its occurrence number among siblings with that label."""
    label_counts: Counter[tuple] = Counter()
    for term in siblings:
        label_counts[term.label] += 1
        yield term.label, label_counts[term.label]


def _matches_first_child(term: Term, sample: Term) -> bool:
    if not sample.children:
        return True
    return any(child.label == sample.children[0].label for child in term.children)


def _run_merge(steps: _MergeSteps) -> None:
    stack = [steps]
    while stack:
        if pair := next(stack[-1], None):
            stack.append(_merge_sample(*pair))
        else:
            stack.pop()


def _merge_sample(term: Term, sample: Term) -> _MergeSteps:
    """Merge a sample into its matching term."""
    term.optional |= sample.optional
    term.repeated |= sample.repeated
    term.pages += sample.pages
    term.characters += sample.characters
    term.linked += sample.linked
    term.pieces += sample.pieces
    if term.constant != sample.constant:
        term.constant = None
    if not (term.children or sample.children):
        return
    if len(term.children) > _MAX_SIBLINGS:
        yield from _merge_by_key(term, sample)
        return

    terms, prev = term.children, -1
    insertions: list[tuple[int, Term]] = []
    for child, target in zip(sample.children, align(terms, sample.children)):
        if target is None:
            insertions.append((prev + 1, child))
            continue
        for skipped in terms[prev + 1 : target]:
            skipped.optional = True
        if target <= prev:
            _mark_repeated(terms[target : prev + 1])
        elif child.joined and prev >= 0:
            _mark_repeated(terms[prev : target + 1])
        yield terms[target], child
        prev = target
    for skipped in terms[prev + 1 :]:
        skipped.optional = True
    for pos, child in reversed(insertions):
        child.optional, child.joined = True, pos < len(terms) and terms[pos].joined
        child.repeated |= child.joined
        terms.insert(pos, child)
    yield from _fold_if_long(term)


def _merge_by_key(term: Term, sample: Term) -> _MergeSteps:
    for key, child in zip(_sibling_keys(sample.children), sample.children):
        if (existing := term.keyed_children.setdefault(key, child)) is child:
            child.optional = child.repeated = child.joined = True
            term.children.append(child)
        else:
            yield existing, child


def _mark_repeated(group: list[Term]) -> None:
    for term in group:
        term.repeated = True
    for term in group[1:]:
        term.joined = True


def _fold_runs(term: Term) -> _MergeSteps:
    collapsed = []
    for (tag, name, _), run in groupby(term.children, key=lambda child: child.label):
        first, *rest = run
        collapsed.append(first)
        if tag in _LAYOUT_TAGS and not name and 1 + len(rest) < _MIN_LAYOUT_RUN:
            collapsed += rest
        else:
            for sibling in rest:
                first.repeated = True
                yield first, sibling
    term.children = collapsed
    yield from _fold_if_long(term)


def _fold_if_long(term: Term) -> _MergeSteps:
    """Collapse a long child list into one repeated group of optional terms, allowing any order.

    Children with few distinct labels are treated as a list and merged by label. Many distinct
    labels indicate multiple layouts, so those terms stay separate to preserve their constants.
    """
    if len(term.children) > _MAX_SIBLINGS:
        first_by_label: dict[tuple, Term] = {}
        for child in term.children:
            child.optional, child.joined = True, False
            first_by_label.setdefault(child.label, child)
        if len(first_by_label) <= _MAX_SIBLINGS // 2:
            for child in term.children:
                if (first := first_by_label[child.label]) is not child:
                    yield first, child
            term.children = list(first_by_label.values())
        _mark_repeated(term.children)
