"""Detect benchmark contamination with a prefix-filtered set join, using only built-in DataFrame functions.

Each benchmark item is split into sliding windows, and each window is a set of word shingles. A document can match a
window only if it contains all of those shingles. With shingles ordered by ascending corpus frequency, the prefix
filter therefore needs only the rarest one, which is used as the join key. Its offset within the window determines
the candidate start position in the document. Candidates that extend beyond the document are dropped, and the rest
are verified by exact word comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.spans import merge_spans
from feira.llm.workspace import MaterializedTable, Workspace, broadcast_if_small
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize

SHINGLE_WORDS = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# The key includes a hash of the text so that rows with a null or duplicate ID keep their own results.
_ROW_KEY = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return each document's overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The result has ``doc_id``, ``n_words``,
    ``n_hit`` (the number of words covered by a matching window), ``spans`` (the merged ranges of those words, with
    zero-based ``start`` and exclusive ``end``) and ``item_ids`` (distinct, sorted as strings).

    Null or empty text has no words, in both documents and items. Items with a null ID still match but are omitted
    from ``item_ids``, and duplicate items count once. Each document row produces one output row, even if its ID is
    null or duplicated. Other columns are ignored. An empty benchmark produces no matches, and an empty ``docs``
    produces no rows.
    """
    matches = _find_matches(docs, benchmark, window_words)
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    word_counts = _with_text_hash(docs).select(*_ROW_KEY, n_words.alias("n_words"))
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return lookup_join(word_counts, matches, _ROW_KEY, match_nulls=True).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=n_hit, spans=spans, item_ids=F.coalesce("item_ids", F.array())
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match, preserving all input columns."""
    matches = _find_matches(docs, benchmark, window_words).select(*_ROW_KEY)
    keyed_docs = docs.select(
        "doc_id", *alias_columns(text_hash=F.xxhash64("text"), whole=F.struct("*"))
    )
    return lookup_join(keyed_docs, matches, _ROW_KEY, "anti", match_nulls=True).select(
        "whole.*"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for the documents that match at least one benchmark window."""
    keyed_docs = _with_text_hash(docs)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(
            _build_benchmark_windows(benchmark, window_words),
            widths=F.collect_set("width"),
            shingles=F.sum(F.size("words") - F.col("width") + 1),
            size=F.sum(F.octet_length("phrase") + 64),
        )
        doc_shingles = _build_shingles(
            keyed_docs.select(*_ROW_KEY, _words().alias("words")),
            windows.facts["widths"] or [SHINGLE_WORDS],
        )
        prefixes = workspace.store(_select_rarest_shingles(windows, doc_shingles))
        candidates = workspace.store(
            _find_candidates(doc_shingles, prefixes), places=F.sum(F.size("places"))
        )
        occurrences = workspace.store(
            _verify_candidates(keyed_docs, candidates, windows)
        )
        matches, stats = materialize(
            lookup_join(
                merge_spans(occurrences.rows, _ROW_KEY),
                _collect_item_ids(occurrences.rows, windows),
                _ROW_KEY,
                match_nulls=True,
            ),
            size=F.sum(32 * (2 + F.size("spans") + F.size("item_ids"))),
        )
    return broadcast_if_small(matches, stats["size"])


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _words() -> Column:
    lowercased = F.translate(F.coalesce("text", F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _start_positions(length: Column) -> Column:
    """Return the start index of every n-gram of the given length in ``words``, or null if there are none."""
    last_start = F.size("words") - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        *alias_columns(item_id=F.col("item_id").cast("string"), words=_words())
    )
    length = F.least(F.size("words"), F.lit(window_words))
    windows = items.filter(length > 0).withColumn(
        "at", F.explode(_start_positions(length))
    )
    windows = windows.select(
        "item_id", F.slice("words", F.col("at") + 1, length).alias("words")
    ).distinct()
    return windows.withColumns(
        {
            "phrase": F.array_join("words", " "),
            "width": F.least(F.size("words"), F.lit(SHINGLE_WORDS)),
        }
    )


def _shingle_hash() -> Column:
    """Hash the ``width`` words starting at position ``at``."""
    words = (
        F.when(F.col("width") > offset, F.get("words", F.col("at") + offset))
        for offset in range(SHINGLE_WORDS)
    )
    return F.xxhash64(*words)


def _build_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into shingles. Widths below ``SHINGLE_WORDS`` are only needed for shorter benchmark items."""
    positions = docs.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "at", F.explode(_start_positions(F.col("width")))
    )
    return positions.select(
        *_ROW_KEY,
        "at",
        *alias_columns(shingle=_shingle_hash(), n_words=F.size("words"))
    )


def _select_rarest_shingles(
    windows: MaterializedTable, doc_shingles: DataFrame
) -> DataFrame:
    """Return each window's rarest ``shingle``, its word offset in the window (``lead``) and the window ``length``.

    Windows with a shingle that is absent from the corpus cannot match, so they are skipped.
    """
    window_shingles = windows.rows.withColumn(
        "at", F.explode(_start_positions(F.col("width")))
    ).select(
        "phrase",
        *alias_columns(shingle=_shingle_hash(), lead="at", length=F.size("words"))
    )
    shingle_keys = broadcast_if_small(
        window_shingles.select("shingle").distinct(),
        16 * (windows.facts["shingles"] or 0),
    )
    frequencies = (
        doc_shingles.join(shingle_keys, "shingle", "semi")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    window_shingles = lookup_join(window_shingles, frequencies, "shingle").fillna(
        {"frequency": 0}
    )
    rarest = window_shingles.groupBy("phrase").agg(
        F.min(F.struct("frequency", "shingle", "lead", "length")).alias("rarest")
    )
    return (
        rarest.select("rarest.*").filter("frequency > 0").drop("frequency").distinct()
    )


def _find_candidates(doc_shingles: DataFrame, prefixes: MaterializedTable) -> DataFrame:
    """Collect each document's candidate spans as ``places``, deduplicated by start position and window length."""
    start = F.col("at") - F.col("lead")
    matches = doc_shingles.join(
        broadcast_if_small(prefixes.rows, 32 * prefixes.row_count), "shingle"
    )
    in_bounds = matches.filter(
        (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    )
    return in_bounds.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.struct(start.alias("start"), "length")).alias("places")
    )


def _verify_candidates(
    keyed_docs: DataFrame, candidates: MaterializedTable, windows: MaterializedTable
) -> DataFrame:
    """Return the candidate spans whose words exactly match a benchmark window."""
    spans = broadcast_if_small(
        candidates.rows, 32 * (candidates.row_count + (candidates.facts["places"] or 0))
    )
    candidate_docs = lookup_join(
        keyed_docs, spans, _ROW_KEY, "inner", match_nulls=True
    ).withColumn("words", _words())
    phrase = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    candidate_phrases = candidate_docs.select(
        *_ROW_KEY, "words", F.inline("places")
    ).select(
        *_ROW_KEY,
        "start",
        *alias_columns(end=F.col("start") + F.col("length"), phrase=phrase)
    )
    benchmark_phrases = broadcast_if_small(
        windows.rows.select("phrase").distinct(), windows.facts["size"]
    )
    return lookup_join(candidate_phrases, benchmark_phrases, "phrase", "semi")


def _collect_item_ids(occurrences: DataFrame, windows: MaterializedTable) -> DataFrame:
    item_lookup = broadcast_if_small(
        windows.rows.select("phrase", "item_id"), windows.facts["size"]
    )
    matched_items = (
        occurrences.select(*_ROW_KEY, "phrase").distinct().join(item_lookup, "phrase")
    )
    return matched_items.groupBy(*_ROW_KEY).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
