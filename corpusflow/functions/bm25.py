"""BM25 keyword scoring (Robertson and Zaragoza, 2009)."""

K1, B = 1.2, 0.75


def weight_sql(
    term_freq: str, doc_length: str, doc_freq: str, num_docs: str, avg_length: str
) -> str:
    """Build SQL for one query term's contribution to a document's BM25 score.

    The term occurs ``term_freq`` times in a document of ``doc_length`` terms, and appears in
    ``doc_freq`` of the ``num_docs`` documents.
    """
    idf = f"ln(1D + ({num_docs} - {doc_freq} + 0.5D) / ({doc_freq} + 0.5D))"
    saturation = f"{K1}D * ({1 - B}D + {B}D * {doc_length} / {avg_length})"
    return f"{idf} * {term_freq} * {K1 + 1}D / ({term_freq} + {saturation})"


def scores_sql(documents: str, query_terms: str) -> str:
    """Build SQL that scores a small collection stored in one row as an array of term arrays."""
    total_length = f"aggregate({documents}, 0L, (total, doc) -> total + size(doc))"
    term_stats = f"""filter(transform({query_terms}, asked -> named_struct(
        'term', asked,
        'holders', size(filter({documents}, doc -> array_contains(doc, asked))),
        'mean_length', try_divide({total_length}, size({documents}))
    )), known -> known.holders > 0)"""
    term_freq = "(size(doc) - size(array_remove(doc, known.term)))"
    weight = weight_sql(
        term_freq,
        "size(doc)",
        "known.holders",
        f"size({documents})",
        "known.mean_length",
    )
    return f"""aggregate({term_stats}, transform({documents}, doc -> 0D),
        (sums, known) -> zip_with(sums, {documents}, (so_far, doc) -> so_far + {weight}))"""
