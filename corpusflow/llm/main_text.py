"""Main text extraction from web pages using per-host wrapper induction.

A wrapper captures what a single page cannot show: which text belongs to the site template, which
lists are menus, and which element usually contains the text that varies between pages.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from corpusflow.llm.arrays import iter_batch_slices
from corpusflow.llm.frames import (
    batched_udf,
    text_key,
    valid_utf8_or_empty,
    join_results,
)
from corpusflow.llm.page_trees import (
    ARTICLE,
    CONTAINERS,
    HEADINGS,
    MAIN,
    SURROUNDING,
    parse_page,
)
from corpusflow.llm.wrappers import (
    TEXT,
    TextPiece,
    Term,
    generalise,
    matching_children,
    build_page_wrapper,
)
from corpusflow.operators.joins import skew_join
from corpusflow.sources.scratch import materialize, materialize_with_metrics

_PARTIAL_WRAPPER_SCHEMA = "host string, part long, wrapper string"
_BATCH_BYTES = 8 << 20
# Larger wrappers are sent once per group of pages instead of being joined to every page.
_JOINED_BYTES = 64 << 10
# Buckets per host at each merge stage, so that no single task processes all of a host's pages.
_MERGE_PARTS = (4096, 64, 1)
_MIN_TEMPLATE_PAGES = 3
_MENU_LINK_SHARE = 0.8
_MAIN_TEXT_SHARE = 0.6


def extract_host(url: str) -> Column:
    """Return the lowercase host of a URL, or an empty string if there is none."""
    return lower(
        regexp_extract(valid_utf8_or_empty(url), r"//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, serialized for ``Term.from_json``.

    Pages with the same structure are combined map-side. Different structures are aligned in hash
    order rather than arrival order.
    """
    host_pages_df = pages.select(
        extract_host(url).alias("host"), valid_utf8_or_empty(html).alias("html")
    )
    wrappers = host_pages_df.filter("host != ''").mapInArrow(
        _page_wrappers, _PARTIAL_WRAPPER_SCHEMA
    )
    for num_buckets in _MERGE_PARTS:
        wrappers = (
            wrappers.withColumn("target", pmod("part", lit(num_buckets)))
            .repartition("host", "target")
            .sortWithinPartitions("host", "target", "part")
            .mapInArrow(_merge_wrappers, _PARTIAL_WRAPPER_SCHEMA)
        )
    return wrappers.drop("part")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. By default,
    ``wrappers`` are inferred from ``pages``. A page without a wrapper (e.g. with a null URL) is
    processed in isolation, as in effect are pages whose host has only copies of one page. Null
    or empty HTML, or a page without an article, gives an empty string.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url, html)
    is_large = zeroifnull(octet_length("wrapper")) > _JOINED_BYTES
    wrappers, metrics = materialize_with_metrics(
        wrappers["host", "wrapper"], long=count_if(is_large)
    )
    joined_df, wrapper_col = join_results(
        pages, extract_host(url), wrappers.filter(~is_large)
    )

    def extract_batch(rows: pa.StructArray) -> pa.Array:
        get_extractor = cache(
            lambda serialized: _SiteExtractor(serialized and Term.from_json(serialized))
        )
        pairs = zip(*(field.to_pylist() for field in rows.flatten()))
        return pa.array(
            [
                get_extractor(serialized).main_text(markup)
                for markup, serialized in pairs
            ],
            pa.string(),
        )

    extract_udf = batched_udf(extract_batch, "string", _BATCH_BYTES)
    markup = valid_utf8_or_empty(html)
    if not metrics["long"]:
        return joined_df.withColumn(
            "text", extract_udf(struct(markup, wrapper_col))
        ).drop(wrapper_col)

    join_key = text_key(concat_ws("/", extract_host(url), markup))
    keyed_df = pages.select(
        join_key.alias("key"), extract_host(url).alias("host"), markup.alias("html")
    )
    joined_df, extracted_col = join_results(
        joined_df, join_key, _extract_in_groups(keyed_df, wrappers.filter(is_large))
    )
    pending_markup = when(col(extracted_col).isNull(), markup).otherwise("")
    text = coalesce(extracted_col, extract_udf(struct(pending_markup, wrapper_col)))
    return joined_df.withColumn("text", text).drop(wrapper_col, extracted_col)


def _extract_in_groups(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the ``key`` and ``text`` of each distinct page whose host is in ``wrappers``.

    Each group holds roughly its wrapper's size in HTML, or one batch if that is larger. This
    keeps the replicated wrappers from being much larger in total than their pages.
    """

    def extract_group(group: pa.Table, wrapper: pa.Table) -> pa.Table:
        extractor = _SiteExtractor(Term.from_json(wrapper["wrapper"][0].as_py()))
        texts = [extractor.main_text(markup) for markup in group["html"].to_pylist()]
        return pa.table({"key": group["key"], "text": pa.array(texts, pa.string())})

    host_sizes_df = pages.groupBy("host").agg(
        F.sum(octet_length("html") + 1).alias("bytes")
    )
    num_groups = ceil(
        col("bytes") / greatest(octet_length("wrapper"), lit(_BATCH_BYTES))
    )
    wrappers = materialize(
        wrappers.join(host_sizes_df, "host").withColumn("parts", num_groups)
    )
    salted_df = skew_join(pages, wrappers["host", "parts"], ["host"]).dropDuplicates(
        ["key"]
    )
    salted_df = salted_df.selectExpr(
        "host", "pmod(xxhash64(key), parts) AS part", "key", "html"
    )
    replicated_df = wrappers.selectExpr(
        "host AS site", "explode(sequence(0, parts - 1)) AS n", "wrapper"
    )
    cogrouped = salted_df.groupBy("host", "part").cogroup(
        replicated_df.groupBy("site", "n")
    )
    return materialize(cogrouped.applyInArrow(extract_group, "key binary, text string"))


def _page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, _BATCH_BYTES):
        by_structure: dict[tuple[str, int], Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = build_page_wrapper(parse_page(html))
            if (
                existing := by_structure.setdefault((host, page.structure()), page)
            ) is not page:
                generalise(existing, page)
        yield from _to_record_batches(
            (*key, wrapper) for key, wrapper in by_structure.items()
        )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_all(wrappers: Iterator[Term]) -> Term:
        merged = next(wrappers)
        for wrapper in wrappers:
            generalise(merged, wrapper)
        return merged

    def merge_by_part(rows: Iterator[dict]) -> Iterator[Term]:
        for _, part_rows in groupby(rows, key=lambda row: row["part"]):
            yield merge_all(Term.from_json(row["wrapper"]) for row in part_rows)

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, key=lambda row: (row["host"], row["target"]))
    yield from _to_record_batches(
        (*key, merge_all(merge_by_part(group))) for key, group in groups
    )


def _to_record_batches(
    wrappers: Iterable[tuple[str, int, Term]],
) -> Iterator[pa.RecordBatch]:
    rows = ((host, part, wrapper.to_json()) for host, part, wrapper in wrappers)
    for chunk in batched(rows, 256):
        yield pa.record_batch(list(map(list, zip(*chunk))), ["host", "part", "wrapper"])


class _ContentStats:
    """Content totals per subtree, memoized so that a top-down traversal takes linear time."""

    def __init__(self):
        self._slots: dict[Term, int] = {}
        self._prose: dict[float, dict[Term, int]] = {}

    def varies(self, term: Term) -> bool:
        """Return whether the term contains any non-constant text."""

        def is_variable_text(node: Term) -> bool:
            return node.tag == TEXT and node.constant is None

        return self._sum(term, is_variable_text, self._slots) > 0

    def prose(self, term: Term, template_threshold: float) -> int:
        """Count the term's characters across all its pages, excluding links and template text."""

        def count_prose_chars(node: Term) -> int:
            non_link_chars = max(0, node.characters - node.linked)
            return 0 if _is_template(node, template_threshold) else non_link_chars

        if term.role == SURROUNDING:
            return 0
        return self._sum(
            term, count_prose_chars, self._prose.setdefault(template_threshold, {})
        )

    @staticmethod
    def _sum(term: Term, value_fn: Callable[[Term], int], memo: dict[Term, int]) -> int:
        uncached = [] if term in memo else [term]
        for node in uncached:
            uncached += (
                child for child in _content_children(node) if child not in memo
            )
        for node in reversed(uncached):
            memo[node] = value_fn(node) + sum(
                [memo[child] for child in _content_children(node)]
            )
        return memo[term]


class _SiteExtractor:
    """Applies one host's wrapper to its pages."""

    def __init__(self, wrapper: Term | None):
        self._wrapper = wrapper
        self._matched: dict[Term, Term] = {}
        self._of_wrapper = _ContentStats()
        self._of_page = _ContentStats()

    def main_text(self, html: str) -> str:
        page, self._matched, self._of_page = (
            build_page_wrapper(parse_page(html)),
            {},
            _ContentStats(),
        )
        if self._wrapper:
            self._match(page, self._wrapper)
        page = _unwrap_form(page)
        regions = (
            _find_landmarks(page, ARTICLE)
            or _find_landmarks(page, MAIN)
            or [self._densest(page)]
        )
        pieces = sorted(
            piece
            for region in regions
            for piece in self._content(region, self._template_pages(region))
        )
        blocks = (
            " ".join("".join([piece.text for piece in block]).split())
            for _, block in groupby(pieces, key=lambda piece: piece.block)
        )
        return "\n".join(filter(None, blocks))

    def _match(self, page: Term, wrapper: Term) -> None:
        pairs = [(page, wrapper)]
        for node, term in pairs:
            matches = zip(node.children, matching_children(term, node.children))
            pairs += ((child, match) for child, match in matches if match)
        self._matched = dict(pairs)

    def _term(self, node: Term) -> Term:
        """Return the wrapper term matched to a page node, or the node itself if unmatched."""
        return self._matched.get(node, node)

    def _totals(self, node: Term) -> _ContentStats:
        return self._of_wrapper if node in self._matched else self._of_page

    def _template_pages(self, region: Term) -> float:
        """Return the minimum page count for constant text in the region to count as template.

        If nothing in the region varies, its pages are copies of one article, so the threshold is
        infinite.
        """
        term = self._term(region)
        has_variable_text = self._totals(region).varies(term)
        return (
            max(_MIN_TEMPLATE_PAGES, term.pages / 4)
            if has_variable_text
            else float("inf")
        )

    def _prose_per_page(self, node: Term, template_threshold: float) -> float:
        term = self._term(node)
        return self._totals(node).prose(term, template_threshold) / term.pages

    def _densest(self, node: Term) -> Term:
        """Find the innermost element with most of the host's variable prose and its heading."""
        template_threshold = self._template_pages(node)
        while node.children:
            # For a rare layout, base the threshold on its own page count rather than the host's.
            template_threshold = min(
                [
                    template_threshold,
                    *map(self._template_pages, _content_children(node)),
                ]
            )
            weights = {
                child: self._prose_per_page(child, template_threshold)
                for child in node.children
            }
            best_child = max(weights, key=weights.get)
            has_heading = any(
                child.tag == "h1" and weight for child, weight in weights.items()
            )
            is_dominant = weights[best_child] > _MAIN_TEXT_SHARE * sum(weights.values())
            if (
                has_heading
                or not is_dominant
                or best_child.tag not in CONTAINERS
                or best_child.repeated
            ):
                break
            node = best_child
        return node

    def _content(self, region: Term, template_threshold: float) -> Iterator[TextPiece]:
        nodes = [region]
        for node in nodes:
            for child in node.children:
                if child.tag == TEXT:
                    slot = self._term(child)
                    is_template = (
                        _is_template(slot, template_threshold) and node.tag != "h1"
                    )
                    is_menu = (
                        _is_menu(slot) and node.tag != "p" and node.tag not in HEADINGS
                    )
                    if not (is_template or is_menu):
                        yield from child.pieces
                elif child.role != SURROUNDING:
                    nodes.append(child)
                elif child.tag == "header" and node.role == ARTICLE:
                    nodes += (
                        element for element in child.children if element.tag in HEADINGS
                    )


def _find_landmarks(page: Term, role: str) -> list[Term]:
    """Return the outermost elements with the given role, skipping boilerplate subtrees."""
    nodes = [page]
    for node in nodes:
        if node.role != role:
            nodes += _content_children(node)
    return [node for node in nodes if node.role == role]


def _content_children(term: Term) -> list[Term]:
    return [child for child in term.children if child.role != SURROUNDING]


def _unwrap_form(page: Term) -> Term:
    """Return the form that some frameworks wrap the whole page in, or the page if there is none."""
    node = page
    while (
        len(children := [child for child in node.children if child.tag != "head"]) == 1
    ):
        node = children[0]
        if node.tag == "form" and any(
            child.tag in CONTAINERS for child in node.children
        ):
            return node
    return page


def _is_template(slot: Term, template_threshold: float) -> bool:
    return slot.constant is not None and slot.pages >= template_threshold


def _is_menu(slot: Term) -> bool:
    return slot.linked >= _MENU_LINK_SHARE * slot.characters > 0
