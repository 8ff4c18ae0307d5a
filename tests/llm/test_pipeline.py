from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rolemart.llm import queries
from rolemart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    with_conflicting_columns,
)

SCHEMAS = {
    queries.shingle_classes: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    queries.piece_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,"
    "lang_spans:array<struct<start_word:int,end_word:int,lang:string>>",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.passage_dedup: "doc_id:bigint,text:string,removed_words:bigint,"
    "passages:array<struct<start_word:int,end_word:int,source_id:bigint>>",
    queries.source_mix: "doc_id:bigint,source:string,target_share:double,epoch:int,block_no:bigint,release:bigint,"
    "deadline:bigint,slot:bigint,position:bigint,selected:boolean",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int,row_no:bigint",
    queries.licence_scan: "doc_id:bigint,licence:string,dice:double,"
    "licence_matches:array<struct<licence:string,dice:double,start_word:int,end_word:int>>",
    queries.vector_classes: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_chars:bigint,token_ids:array<int>,n_tokens:bigint,"
    "round_trips:boolean",
}


@pytest.fixture(scope="module")
def empty_folder(sample_folder, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(Path(sample_folder, name))[:0], folder / name)
    return str(folder)


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_folder, query):
    result_df = query(spark, empty_folder)
    assert (result_df.schema.simpleString(), result_df.collect()) == (
        f"struct<{SCHEMAS[query]}>",
        [],
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_folder):
    sample_df = queries.read_table(spark, sample_folder, "documents")
    labelled_df = sample_df.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    ).orderBy("doc_id")
    low_quality_text = labelled_df.filter("quality = 0 AND n_chars > 500").first().text
    # Take every seventh word of high-quality documents to get equally clean text with no shared passages.
    word_pool = " ".join(
        row.text for row in labelled_df.filter("quality = 1").take(300)
    ).split(" ")[::7]
    clean_docs = [word_pool[start::90][:160] for start in range(90)]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(clean_docs[:-1])}
    texts |= {
        100: low_quality_text,
        101: texts[0],
        102: " ".join(apply_random_edits(clean_docs[1], 1, 0)),
        103: " ".join(clean_docs[-1] + clean_docs[2][:60]),
    }
    rows = [
        (doc_id, text, "en", "hot" if 10 <= doc_id < 89 else "rare", len(text))
        for doc_id, text in texts.items()
    ]
    edge_case_rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[3], *edge_case_rows], sample_df.schema),
        "score",
        "passages",
        "position",
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, sample_folder))
        assert docs_df.dtypes == input_df.dtypes or name == "piece_encoding"
        rows_by_stage[name] = [
            row for row in docs_df.collect() if row.doc_id is not None
        ]

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in rows_by_stage[stage_name])

    assert get_doc_ids("quality_filter") == sorted([*range(89), 3, 101, 102, 103])
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("repeated_passages")
        == [*range(89), 103]
    )
    (trimmed_row,) = (
        row
        for row in rows_by_stage["repeated_passages"]
        if row.text != texts[row.doc_id]
    )
    assert (trimmed_row.doc_id, trimmed_row.text, trimmed_row.n_chars) == (
        103,
        " ".join(clean_docs[-1]),
        len(trimmed_row.text),
    )
    assert (
        {*range(10), 103}
        < set(get_doc_ids("source_mix"))
        < set(get_doc_ids("repeated_passages"))
    )
    assert get_doc_ids("piece_encoding") == get_doc_ids("source_mix")
    for row in rows_by_stage["piece_encoding"]:
        assert row.round_trips and row.n_tokens == len(row.token_ids) > 100
        assert (row.score, row.passages, row.position, row["a.b"]) == (
            "score",
            "passages",
            "position",
            "a.b",
        )
