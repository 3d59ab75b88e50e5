"""JVM tokenization (keyword search) and Arrow tokenization (embedding) must yield the same terms."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.functions.embedders import term_occurrences
from corpusflow.functions.text import terms
from tests.awkward_tables import TEXTS
from tests.brute_force import text as brute
from tests.support import make_df, records


@given(
    st.lists(st.none() | st.text() | st.text("Σaİ_.'1 \n\u00a0\u0301")),
    st.integers(0, 2),
)
def test_arrow_batch_tokenization_matches_reference(texts, offset):
    row_ids, term_ids, vocabulary = term_occurrences(
        pa.array(texts, pa.string())[offset:]
    )
    actual = [
        (row_id, vocabulary[term_id]) for row_id, term_id in zip(row_ids, term_ids)
    ]
    indexed_texts = enumerate(texts[offset:])
    assert actual == [
        (row_id, term) for row_id, text in indexed_texts for term in brute.terms(text)
    ]


def test_jvm_tokenization_matches_reference(spark):
    texts_df = make_df(spark, "text string", [(text,) for text in TEXTS])
    for row in records(texts_df.withColumn("terms", terms("text"))):
        assert row["terms"] == brute.terms(row["text"])
