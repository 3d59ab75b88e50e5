"""Reference implementations of text cleaning, chunking, embedding and scoring."""

import hashlib
import html.entities
import math
import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import groupby


@cache
def terms(text):
    runs = groupby(text or "", key=lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(run).lower() for is_term, run in runs if is_term]


def _replace_until_stable(pattern, replacement, text):
    while (replaced := re.sub(pattern, replacement, text, flags=re.DOTALL)) != text:
        text = replaced
    return text


def _link_text(match):
    target, separator, label = match[1].partition("|")
    if target.lower().startswith(("file:", "image:", "category:")):
        return ""
    return label if separator else target


@cache
def strip_markup(text):
    text = re.sub(r"(?s)<!--.*?-->", "", text or "")
    text = re.sub(r"(?s)<ref\b[^>]*/>|<ref\b[^>]*>.*?</ref>", "", text)
    text = _replace_until_stable(
        r"\{\{\{[^{}]*\}\}\}|\{\{(?!\{)(?:(?!\{\{|\}\}).)*\}\}", "", text
    )
    text = _replace_until_stable(r"\[\[((?:(?!\[\[|\]\]).)*)\]\]", _link_text, text)
    text = re.sub(
        r"\[https?://[^\s\]]*(?:\s+([^\]]*))?\]", lambda link: link[1] or "", text
    )
    text = re.sub(r"'{2,}", "", re.sub(r"</?[A-Za-z][^>]*>", "", text))
    lines = []
    for line in text.split("\n"):
        if line.startswith(("{|", "|-", "|}")):
            continue
        if line.startswith(("|", "!")):
            line = re.sub(r"^(?:\|\+|\||!)|\|\||!!", " ", line)
        line = line.lstrip("*#:;")
        if re.fullmatch(r"=+.*[^=]=+\s*", line):
            line = line.rstrip().strip("=")
        lines.append(line)
    return " ".join(
        "".join(map(_decode_entity, re.split(r"(&#?\w+;)", "\n".join(lines)))).split()
    )


def _decode_entity(piece):
    if re.fullmatch(r"&#(\d+|[xX][0-9a-fA-F]+);", piece):
        return html.unescape(piece)
    return (
        html.entities.html5.get(piece[1:], piece)
        if re.fullmatch(r"&\w+;", piece)
        else piece
    )


def _pack(splits, size, overlap):
    chunks, buffer = [], []
    for piece in splits:
        if buffer and len("".join(buffer) + piece) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > overlap or len("".join(buffer) + piece) > size:
                buffer.pop(0)
        buffer.append(piece)
    return [*chunks, "".join(buffer)]


@cache
def chunks(text, size=1000, overlap=100, separators=("\n\n", "\n", ". ", " ", "")):
    text = text or ""
    level, separator = next((n, sep) for n, sep in enumerate(separators) if sep in text)
    parts = text.split(separator) if separator else list(text)
    result, pending = [], []
    for piece in parts[:1] + [separator + part for part in parts[1:]]:
        if len(piece) < size:
            pending.append(piece)
        else:
            result += _pack(pending, size, overlap)
            result += chunks(piece, size, overlap, separators[level + 1 :])
            pending = []
    return [
        chunk.strip()
        for chunk in result + _pack(pending, size, overlap)
        if chunk.strip()
    ]


def embed(text):
    vector = [0.0] * 256
    for term in terms(text):
        digest = hashlib.md5(term.encode()).digest()
        vector[digest[0]] += -1 if digest[1] % 2 else 1
    return vector


def make_bm25_scorer(documents):
    """Return a function that computes the BM25 score of each document containing a query term."""
    term_freqs = {key: Counter(terms(text)) for key, text in documents.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    total_length = sum(tf.total() for tf in term_freqs.values())

    def score_query(query, extra_terms=()):
        scores = Counter()
        for key, tf in term_freqs.items():
            for term in {*terms(query), *extra_terms} & tf.keys():
                idf = math.log(
                    1
                    + (len(term_freqs) - doc_freqs[term] + 0.5)
                    / (doc_freqs[term] + 0.5)
                )
                length_norm = 0.25 + 0.75 * tf.total() * len(term_freqs) / total_length
                scores[key] += idf * tf[term] * 2.2 / (tf[term] + 1.2 * length_norm)
        return dict(scores)

    return score_query


def rank_scores(scores, limit, decimals=6):
    """Return the top ``limit`` entries of a key-to-score mapping as (rank, key, score) tuples."""
    ranked_keys = sorted(scores, key=lambda key: (-round(scores[key], decimals), key))
    return [
        (rank, key, scores[key])
        for rank, key in enumerate(ranked_keys[: max(limit, 0)], start=1)
    ]
