"""Fuzzy string matching by edit distance, using blocking keys to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.operators.joins import lookup_join
from feira.operators.repeats import find_duplicate_hashes
from feira.storage.frames import materialize, create_local_df


def find_nearest_text(
    query_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
) -> DataFrame:
    """For each distinct query, return the ``nearest`` reference string with the same keys and its distance in ``edits``.

    Ties go to the string that sorts first, and queries with no match within ``max_edits`` are omitted. Each
    reference string is split into ``max_edits + 1`` segments, one of which a matching query must contain
    unchanged and at nearly the same position (Li et al., "Pass-Join", 2011). This gives a fixed number of
    join keys per string, regardless of its length, with no false negatives.
    """
    segment = F.col("piece")
    length = F.col("length")
    shift = F.col("shift")
    start = (segment * length / (max_edits + 1)).cast("int")
    stop = ((segment + 1) * length / (max_edits + 1)).cast("int")

    segments = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    index_df = reference_df.select(
        *keys,
        *alias_columns(nearest=text_col, length=F.length(text_col), piece=segments)
    )
    index_df = index_df.withColumn(
        "fragment", F.substr("nearest", start + 1, stop - start)
    )

    alignments_df = create_local_df(
        query_df.sparkSession,
        [(_enumerate_alignments(max_edits),)],
        "each array<struct<longer: int, piece: int, shift: int>>",
    )
    probes_df = (
        query_df.select(*keys, text_col)
        .distinct()
        .withColumn("placements", alignments_df.scalar())
        .select(*keys, text_col, F.inline("placements"))
        .withColumn("length", F.length(text_col) - F.col("longer"))
        .filter(
            (length >= 0) & (start + shift >= 0) & (stop + shift <= F.length(text_col))
        )
        .withColumn("fragment", F.substr(text_col, start + shift + 1, stop - start))
    )
    return (
        probes_df.join(index_df, [*keys, "length", "piece", "fragment"])
        .withColumn("edits", F.levenshtein(text_col, "nearest", max_edits))
        .filter("edits >= 0")
        .groupBy(*keys, text_col)
        .agg(F.min(F.struct("edits", "nearest")).alias("best"))
        .select(*keys, text_col, "best.nearest", "best.edits")
    )


def group_by_single_typo(
    df: DataFrame, exact_col: str, fuzzy_col: str, id_col: str
) -> DataFrame:
    """Return (``id_col``, ``group``) pairs for rows that match on ``exact_col`` and are within one typo on ``fuzzy_col``.

    A typo inserts, deletes, substitutes or moves one character, so two such strings become equal after deleting at
    most one character from each. A group is the 64-bit hash of a deletion variant shared by multiple rows. The hash
    is an XOR over characters and their positions, so each variant's hash is derived from the next in constant time
    without building the string. The cost is therefore linear in string length.
    """
    pos, chars = F.col("place"), F.col("letters")
    blocks_df = df.withColumn("block", F.xxhash64(exact_col))
    char_hashes = F.transform(chars, lambda char, i: F.xxhash64(char, i))
    full_hash = F.aggregate(
        char_hashes, F.col("block"), lambda acc, x: acc.bitwiseXOR(x)
    )
    # Moving the deletion one position earlier shifts the next character, if any, into this position.
    shifted_hash = F.when(
        pos + 1 < F.size(chars), F.xxhash64(chars[pos + 1], pos)
    ).otherwise(0)
    hash_delta = F.when(
        pos < F.size(chars), F.xxhash64(chars[pos], pos).bitwiseXOR(shifted_hash)
    )
    suffix_window = (
        Window.partitionBy(id_col, "block")
        .orderBy(pos.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    variants_df, _ = materialize(
        lookup_join(
            blocks_df, find_duplicate_hashes(blocks_df, "block"), "block", "semi"
        )
        .repartition(id_col, "block")
        .withColumn("letters", F.array_remove(F.split(fuzzy_col, ""), ""))
        .withColumn("whole", full_hash)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size(chars))))
        .select(
            id_col, "block", "place", F.coalesce(hash_delta, "whole").alias("change")
        )
        .select(id_col, "block", F.bit_xor("change").over(suffix_window).alias("group"))
        .distinct()
        .drop("block")
    )
    return lookup_join(
        variants_df, find_duplicate_hashes(variants_df, "group"), "group", "semi"
    )


def _enumerate_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment index, shift) combinations to probe for a match within ``max_edits``."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
