"""Reference implementations of rendering, extraction and search for stored web pages."""

import html
import re

from tests.brute_force import text

INLINE_TAGS = {"a", "b", "i", "em", "strong", "span"}


def _normalize_text(raw_text):
    return " ".join(html.unescape(raw_text).split())


def _tokenize_html(markup):
    """Yield (lowercase tag name, source) pairs. Closing tags keep their slash; text uses None."""
    for index, token in enumerate(re.split(r"(<[A-Za-z/!][^>]*>)", markup)):
        yield (
            re.match(r"<(/?[^\s/>]*)", token)[1].lower() if index % 2 else None
        ), token


def _parse_attributes(tag):
    matches = re.findall(r"""([^\s=]+)\s*=\s*(?:"([^"]*)"|'([^']*)')""", tag)
    return {
        name.lower(): double_quoted or single_quoted
        for name, double_quoted, single_quoted in reversed(matches)
    }


def _find_element(markup, tag_name):
    return re.search(rf"(?is)<{tag_name}(?:\s[^>]*)?>(.*?)</{tag_name}\s*>", markup)


def _to_plain_text(markup):
    def render_token(name, token):
        return token if name is None else "" if name.lstrip("/") in INLINE_TAGS else " "

    return _normalize_text(
        "".join(render_token(name, token) for name, token in _tokenize_html(markup))
    )


def _to_markdown(markup):
    blocks = []
    buffer = ""
    prefix = ""
    open_link = None
    for name, token in [*_tokenize_html(markup), ("end", "")]:
        if name is None:
            buffer += token
        elif name == "a":
            open_link = (len(buffer), _parse_attributes(token).get("href"))
        elif name == "/a":
            if open_link and open_link[1] is not None:
                buffer = f"{buffer[: open_link[0]]}[{buffer[open_link[0] :]}]({open_link[1]})"
            open_link = None
        elif name.lstrip("/") not in INLINE_TAGS:
            blocks += (
                [prefix + _normalize_text(buffer)] if _normalize_text(buffer) else []
            )
            heading = re.fullmatch(r"h([1-6])", name)
            prefix = (
                "#" * int(heading[1]) + " " if heading else "- " if name == "li" else ""
            )
            buffer, open_link = "", None
    return "\n\n".join(blocks)


def render(markup):
    """Extract the title, plain text, Markdown, images and favicon from an HTML page."""
    page = re.sub(
        r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", "", markup
    )
    body = re.sub(r"(?is)<head(?:\s[^>]*)?>.*?</head\s*>", "", page)
    article = _find_element(body, "article")
    title = _find_element(page, "title")
    tags = [
        (name, _parse_attributes(token)) for name, token in _tokenize_html(page) if name
    ]
    images = [attrs for name, attrs in tags if name == "img" and attrs.get("src")]
    links = [attrs for name, attrs in tags if name == "link"]
    icons = [link for link in links if "icon" in link.get("rel", "").lower().split()]
    return {
        "title": title and _normalize_text(title[1]),
        "text_basic": _to_plain_text(article[1] if article else body),
        "text_advanced": _to_plain_text(body),
        "markdown_basic": _to_markdown(article[1] if article else body),
        "markdown_advanced": _to_markdown(body),
        "images": [html.unescape(image["src"]) for image in images],
        "image_descriptions": [html.unescape(image.get("alt", "")) for image in images],
        "favicon": (
            html.unescape(icons[0]["href"]) if icons and "href" in icons[0] else None
        ),
    }


def get_argument(request, name, default):
    return default if request.get(name) is None else request[name]


class Crawl:
    """In-memory page store holding the latest successful fetch of each URL."""

    def __init__(self, fetches):
        sorted_fetches = sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
        latest = {
            fetch["url"]: fetch for fetch in sorted_fetches if fetch["html"] is not None
        }
        self.pages = {
            url: {**fetch, **render(fetch["html"])} for url, fetch in latest.items()
        }
        self.passages = {
            (url, index): chunk
            for url, page in self.pages.items()
            for index, chunk in enumerate(text.chunks(page["text_basic"]))
        }
        self._score_pages = text.make_bm25_scorer(
            {url: p["text_basic"] for url, p in self.pages.items()}
        )
        self._score_passages = text.make_bm25_scorer(self.passages)

    def search(self, request):
        """Return the ranked hits for a request, each with its URL, score, and text or passages."""
        topic = get_argument(request, "topic", "general")
        limit = get_argument(request, "max_results", 5)
        allowed_urls = {
            url
            for url, page in self.pages.items()
            if topic in ("general", page["topic"])
        }
        if request.get("search_depth") == "advanced":
            return self._search_passages(request, allowed_urls, limit)
        scores = self._score_pages(request["search_query"])
        hits = []
        filtered_scores = {
            url: score for url, score in scores.items() if url in allowed_urls
        }
        for _, url, score in text.rank_scores(filtered_scores, limit):
            hits.append({"url": url, "score": score})
            if request.get("include_raw_content"):
                hits[-1]["raw_content"] = self.pages[url]["text_basic"]
        return hits

    def _search_passages(self, request, allowed_urls, limit):
        scores_by_url = {}
        chunks_per_source = get_argument(request, "chunks_per_source", 3)
        for (url, index), score in self._score_passages(
            request["search_query"]
        ).items():
            if url in allowed_urls and chunks_per_source > 0:
                scores_by_url.setdefault(url, {})[index] = score
        max_scores = {
            url: max(scores.values()) for url, scores in scores_by_url.items()
        }
        return [
            {
                "url": url,
                "score": source_score,
                "passages": [
                    {
                        "chunk_index": index,
                        "chunk_text": self.passages[url, index],
                        "score": score,
                    }
                    for _, index, score in text.rank_scores(
                        scores_by_url[url], chunks_per_source
                    )
                ],
            }
            for _, url, source_score in text.rank_scores(max_scores, limit)
        ]

    def extract(self, request):
        """Return a page's content or passages and requested media, or None for an unknown URL."""
        page = self.pages.get(request["subject"])
        if page is None:
            return None
        output_format = "text" if request.get("format") == "text" else "markdown"
        depth = "advanced" if request.get("extract_depth") == "advanced" else "basic"
        result = {"url": page["url"], "content": page[f"{output_format}_{depth}"]}
        if request.get("query") is not None:
            chunks = dict(enumerate(text.chunks(result.pop("content"))))
            scores = dict.fromkeys(chunks, 0.0) | text.make_bm25_scorer(chunks)(
                request["query"]
            )
            result["passages"] = [
                {"chunk_index": index, "chunk_text": chunks[index], "score": score}
                for _, index, score in text.rank_scores(
                    scores, get_argument(request, "chunks_per_source", 3)
                )
            ]
        for media in ("images", "favicon"):
            if request.get(f"include_{media}") and page[media] is not None:
                result[media] = page[media]
        return result
