import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rolemart.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text() | st.text("aabehnrt  \n\r▁.=-é梦<s>", max_size=200), min_size=1)
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.integers(3, 300) | st.sampled_from([0, 28705, 31999]), max_size=12))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([[1, *ids, 2]])).to_pylist() == [
        library.decode([1, *ids, 2])
    ]


def test_edge_case_and_very_long_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        " " * 50_001,
        "thethere" * 20_000,
        "many short words " * 150_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "token_ids", "result"
    )
    rows = pieces.decode(pieces.encode(docs_df, model), model).collect()
    assert [row.token_ids for row in rows] == library.encode(
        [text or "" for text in texts], add_eos=True
    )
    assert [(row.decoded, row.result) for row in rows] == [
        (text or "", "result") for text in texts
    ]


def test_decode_handles_missing_and_unknown_ids(spark, model, library):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 32_000],)], "token_ids array<int>"
    )
    assert [row.decoded for row in pieces.decode(df, model).collect()] == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_sample_digests_match_sentencepiece(spark, sample_folder, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    docs = queries.read_table(spark, sample_folder, "documents").collect()
    actual = queries.piece_round_trip(spark, sample_folder).collect()
    assert sorted(actual) == sorted(
        (row.doc_id, *compute_digests(row.text)) for row in docs
    )
