"""End-to-end tests that each pipeline stage's output propagates to the token files."""

import corpus_pipeline
from tests.llm.texts import (
    documents,
    replace_words,
    collect_doc_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

BENCHMARK_ITEM = prose(900, 30, "de")


def write_corpus(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    bad_texts = [
        "too short",
        prose(60).replace(" ", " ### "),
        prose(1),
        replace_words(prose(2), 200),
    ]
    texts = [*map(prose, range(60)), *bad_texts, f"{prose(64)} {BENCHMARK_ITEM}"]
    docs = documents(spark, texts)
    folder = write_corpus(spark, docs, tmp_path)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == input_columns or name == "token_files"
        ids_by_stage[name] = collect_doc_ids(docs)

    clean_ids = list(range(60))
    assert ids_by_stage == {
        "quality_rules": [*clean_ids, 62, 63, 64],
        "near_duplicates": [*clean_ids, 64],
        "decontamination": clean_ids,
        "source_mixing": clean_ids,
        "token_files": clean_ids,
    }


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    audit_df = corpus_pipeline.run(
        spark, write_corpus(spark, make_edge_case_documents(spark), tmp_path)
    )
    assert {None, 6} <= set(collect_doc_ids(audit_df)) <= {None, -(2**63), 6, 8, 9}


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    audit_df = corpus_pipeline.run(
        spark, write_corpus(spark, make_empty_documents(spark), tmp_path)
    )
    assert (
        audit_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and audit_df.isEmpty()
    )
