import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from corpusflow.llm.queries import PIECE_MODEL, piece_round_trips
from corpusflow.llm.sentence_pieces import (
    build_chunk_table,
    decode_pieces,
    encode_pieces,
)
from corpusflow.llm.token_ids import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    check_and_drop_passthrough,
    prose,
)
from tests.support import assert_same_rows, make_df, values

FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 19,
    "▁",
    "\n",
    "\t",
    "the",
    "ing",
    "É",
    "12",
    "<s>",
    "𝔘",
    "\x00",
]


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.mark.parametrize("max_chunks", [0, 40, 10**6])
def test_ids_match_sentencepiece_for_any_chunk_table_size(spark, model, max_chunks):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(600)]
    rows = [*enumerate([*texts, prose(rng, 30_000), "x" * 20_000]), *EDGE_CASE_ROWS]
    processor = SentencePieceProcessor(model)
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "ids": ids,
            "decoded": processor.decode(ids) or "",
        }
        for doc_id, text in rows
        for ids in [processor.encode(text or "")]
    ]
    encoded_df = encode_pieces(documents(spark, rows), model, max_chunks)
    assert_same_rows(
        check_and_drop_passthrough(decode_pieces(encoded_df, model)), expected
    )


def test_chunk_table_contains_most_frequent_distinct_chunks(spark, model):
    docs = documents(spark, [(1, "a b  c a"), (2, "a▁b d"), (3, None)])
    assert values(build_chunk_table(docs, model), "chunk") == [
        b"  c",
        b" a",
        b" b",
        b" d",
    ]
    assert values(build_chunk_table(docs, model, max_chunks=3), "chunk") == [
        b" a",
        b" b",
    ]


def test_null_ids_and_empty_tables(spark, model):
    ids_df = make_df(spark, "ids array<int>", [(None,), ([],), ([None],)])
    assert values(decode_pieces(ids_df, model), "decoded") == ["", "", ""]
    assert (
        check_and_drop_passthrough(
            encode_pieces(documents(spark, []), model, decode=True)
        )
        == []
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model, tmp_path):
    # Create a synthetic cross-word piece by moving the whitespace marker of a real piece.
    invalid_model_path = tmp_path / "crossing.model"
    invalid_model_path.write_bytes(
        Path(model).read_bytes().replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="cross"):
        encode_pieces(documents(spark, EDGE_CASE_ROWS), str(invalid_model_path))


def test_piece_round_trips_on_sample_data(spark, sample, model):
    processor = SentencePieceProcessor(model)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                processor.decode(ids).encode()
            ).hexdigest(),
        }
        for doc in sample.rows("documents")
        for ids in [processor.encode(doc["text"])]
    ]
    assert_same_rows(piece_round_trips(spark, sample.dir), expected)
