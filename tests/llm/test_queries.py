"""Tests for the LLM operators with production settings on the sample corpus."""

from hashlib import sha256

import duckdb
import pytest

from feira.llm import queries
from feira.llm.__main__ import main
from feira.llm.corpus import read_corpus_table
from feira.llm.token_files import read_token_files
from tests.llm.support import to_sorted_tuples, generate_text, table
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_dicts,
    read_reference_sql,
)

QUERIES_WITH_SQL = (
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.embedding_neighbours,
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample}/{name}.parquet'"
            )
        expected = collect_dicts(conn.sql(read_reference_sql(query)).to_arrow_table())
    assert_same_rows(collect_dicts(query(spark, sample)), expected)


def test_cli_writes_token_files_and_index(spark, sample, tmp_path):
    main(
        [
            "packed_token_ids",
            "--data",
            sample,
            "--tokens",
            f"{tmp_path}/tokens",
            "--output",
            f"{tmp_path}/index",
        ]
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert index_df.count() == read_corpus_table(spark, sample, "documents").count()
    assert_same_rows(
        collect_dicts(index_df),
        collect_dicts(read_token_files(spark, f"{tmp_path}/tokens").drop("ids")),
    )


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic texts. Each copy uses different brackets so that the repeated span ends at the passage boundary.
    short = generate_text(1, 99)[:399]
    long = generate_text(2, 99)[:400]
    single_word = generate_text(3, 99).replace(" ", "")[:400]
    assert len(short.split()) > 50
    texts = [
        f"{left}{passage}{right}"
        for passage in (short, long, single_word)
        for left, right in ("<>", "()")
    ]
    texts.append(generate_text(4, 200)[:900])
    table(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "<>"),
        (3, 402, 400, 1, "()"),
        (4, 402, 400, 1, "<>"),
        (5, 402, 400, 1, "()"),
        (6, 900, 0, 0, texts[6]),
    ]
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert to_sorted_tuples(result_df) == [
        (*counts, sha256(retained_text.encode()).hexdigest())
        for *counts, retained_text in expected
    ]


def test_quality_classifier_accuracy_on_held_out_set(spark, sample):
    scored_df = queries.document_quality(spark, sample).join(
        read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.9


def test_language_detection_accuracy_on_held_out_set(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").select("lang_pred", "lang").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_language_model_outperforms_unigram_baseline_on_held_out_set(spark, sample):
    scores = queries.language_model_scores(spark, sample).toPandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.piece_segmentations],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_arrow_eval_and_prunes_unused_columns(spark, sample, query):
    plan = get_query_plan(query(spark, sample))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
