"""Five-stage pipeline that converts raw documents to training token ids. Each stage consumes the previous one's output.

Every stage takes the Spark session, the documents and the corpus directory. All but the last preserve their input
columns, regardless of column names, and all return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.corpus import read_corpus_table, read_documents
from feira.llm.decontamination import drop_contaminated
from feira.llm.jaccard_join import drop_near_duplicates
from feira.llm.language_id import fit_language_identifier, filter_by_language_score
from feira.llm.pieces import encode_pieces
from feira.llm.queries import PIECE_MODEL, NUM_SEGMENTATIONS
from feira.llm.repeated_spans import strip_repeated_text
from feira.llm.vocabularies import resolve_tokenizer_path
from feira.llm.workspace import Workspace
from feira.storage.frames import materialize

# About 50 words at 5 bytes each (four letters and a space).
PASSAGE_BYTES = 250


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or score below 50% probability for every trained language.

    The model is trained on the documents' own ``lang`` column. A null label only excludes a row from training.
    """
    return filter_by_language_score(
        docs, fit_language_identifier(docs, resolve_tokenizer_path(PIECE_MODEL))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Repeated ids are deduplicated and null ids are dropped."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and drop documents left empty as a result. Null texts pass through unchanged."""
    return strip_repeated_text(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows are checked independently, and null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's n-best SentencePiece segmentations, verified by decoding. Null texts produce no pieces."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), NUM_SEGMENTATIONS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, writing each result to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir)).rows
        return materialize(final_stage(spark, docs, sf_dir))[0]
