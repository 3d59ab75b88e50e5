import random
from array import array

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from corpusflow.llm.queries import WORD_VOCABULARY
from corpusflow.llm.token_ids import tokenizer_file
from corpusflow.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    check_and_drop_passthrough,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df, records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = {doc_id: prose(rng, 300) for doc_id in range(20)}
    passage = prose(rng, 60)
    dirty_texts = {
        20: "12345 !!!",
        21: texts[0],
        22: replace_random_words(rng, texts[1], 2),
        23: f"{prose(rng, 150)}1{passage}",
        24: f"{passage}2{prose(rng, 150)}",
        # This is a fake password used only for testing.
        25: f'{prose(rng, 50)} password = "x9-Kq22z"',
    }
    rows = [*texts.items(), *dirty_texts.items(), *EDGE_CASE_ROWS, (2, texts[2])]
    document_rows = [
        (n, text, "xx" if n else None, None, text and len(text) or 0)
        for n, text in rows
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, document_rows))
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_rows = check_and_drop_passthrough(docs)
        assert docs.dtypes == input_dtypes and all(
            row["n_chars"] == len(row["text"]) for row in stage_rows
        )
        outputs.append([(row["doc_id"], row["text"]) for row in stage_rows])

    language_filtered, doc_deduped, substring_deduped, masked = map(dict, outputs)
    assert set(dict(rows)) - set(language_filtered) == {20, -1, -2, -3}
    assert set(language_filtered) - set(doc_deduped) == {21, 22}
    assert len(set(outputs[1])) == len(outputs[1])
    assert [substring_deduped[n] for n in (23, 24)] == [
        dirty_texts[n].replace(passage, "") for n in (23, 24)
    ]
    assert masked[25] == dirty_texts[25].replace("x9-Kq22z", "[SECRET]")
    assert texts.items() <= masked.items()
    token_chunks = records(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    assert {chunk["doc_id"] for chunk in token_chunks} == set(masked)
    encode = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY)).encode
    assert {(chunk["doc_id"], *array("I", chunk["ids"])) for chunk in token_chunks} == {
        (doc_id, *encode(text, add_special_tokens=False).ids, 2)
        for doc_id, text in outputs[-1]
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert records(result) == [] and result.columns[-2:] == ["sequence_id", "offset"]
