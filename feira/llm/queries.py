"""Queries that run each operator with production settings on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.corpus import in_fold, read_corpus_table, read_documents
from feira.llm.decontamination import find_contamination
from feira.llm.jaccard_join import find_near_duplicate_components
from feira.llm.language_id import fit_language_identifier, identify_languages
from feira.llm.language_model import score_texts
from feira.llm.neighbours import nearest_neighbours
from feira.llm.pieces import encode_pieces
from feira.llm.quality import fit_quality, score_quality
from feira.llm.repeated_spans import remove_repeated_spans
from feira.llm.token_counts import count_tokens
from feira.llm.token_files import read_token_files, write_token_files
from feira.llm.vocabularies import resolve_tokenizer_path
from feira.storage.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
NUM_SEGMENTATIONS = 3
CONTEXT_TOKENS = 2048
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def is_held_out() -> Column:
    """Return a predicate matching the documents held out from classifier training."""
    return in_fold(3, 1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_components(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    scorer = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, scorer).select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(),
            score="score",
            predicted=(F.col("score") >= 0.5).cast("int"),
        ),
        *alias_columns(
            n_lines=F.size("line_scores"),
            n_bad_lines=F.size(F.filter("line_scores", lambda score: score < 0.5)),
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    model = fit_language_identifier(
        docs.filter(~is_held_out()), resolve_tokenizer_path(PIECE_MODEL)
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the rest."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=F.col("n_bytes") - F.octet_length("kept"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read back each document's location and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), folder, end_id=0
    )
    return read_token_files(spark, folder, with_ids=False)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations and whether the best one round-trips."""
    return encode_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL),
        NUM_SEGMENTATIONS,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.col("n_hit") > 0,
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    return score_texts(read_documents(spark, data_dir), train_on=~in_fold(7, 2)).select(
        "doc_id",
        *alias_columns(held_out=~F.col("trained_on")),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding among all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        embeddings,
        NUM_NEIGHBOURS,
    )
