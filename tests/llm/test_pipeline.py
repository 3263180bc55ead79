import pytest

import corpus_pipeline
from feira.llm.pieces import decode_pieces
from feira.llm.queries import PIECE_MODEL
from feira.llm.vocabularies import resolve_tokenizer_path
from feira.storage.frames import materialize
from tests.llm.support import to_sorted_tuples, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark,
    folder,
    texts: list[tuple[int | None, str | None]],
    benchmark_items: list[str],
) -> str:
    rows = [
        (doc_id, text, None if doc_id == 1 else "aa", None, text and len(text) or None)
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = generate_text(50, 100)
    benchmark_item = generate_text(51, 12)
    texts = {
        1: generate_text(1, 20_000),
        2: generate_text(2, 200),
        3: generate_text(2, 200) + " kalo",
        4: f"{generate_text(4, 150)}<{passage}>",
        5: f"({passage}){generate_text(5, 150)}",
        6: f"{generate_text(6, 50)} {benchmark_item.upper()}",
        7: passage,
        8: "12 + 34",
        9: "",
        10: None,
    }
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (2, texts[2]), (None, generate_text(11, 30))],
        [benchmark_item],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    expected_ids_by_stage = [
        [None, 1, 2, 2, 3, 4, 5, 6, 7],
        [1, 2, 4, 5, 6, 7],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 5],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs_df, _ = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes and to_sorted_tuples(
            docs_df.select("doc_id")
        ) == to_sorted_tuples(zip(expected_ids))

    expected_docs = [
        (doc_id, texts[doc_id].replace(passage, ""))
        for doc_id in expected_ids_by_stage[-1]
    ]
    assert to_sorted_tuples(docs_df.select("doc_id", "n_chars")) == [
        (doc_id, len(text)) for doc_id, text in expected_docs
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        to_sorted_tuples(decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL)))
        == expected_docs
    )


@pytest.mark.parametrize("texts", [[], [(2, "kalo mi")]], ids=["empty", "one document"])
def test_pipeline_end_to_end(spark, tmp_path, texts):
    encoded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, []))
    assert (
        to_sorted_tuples(decode_pieces(encoded_df, resolve_tokenizer_path(PIECE_MODEL)))
        == texts
    )
