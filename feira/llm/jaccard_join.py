"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Similar sets
differ in at most H shingles. If a probe budget of H + 1 units is allocated over a set's segments, 0, 1 or 2 each, then
any similar set matches exactly in a one-unit segment, or within one shingle in a two-unit segment. An inverted index
of the segments and their 1-deletion neighbourhoods therefore finds every match, and each set can allocate its budget
to the shortest posting lists.

1. Count whole segments first. A set with more than H unique segments has a zero-cost allocation that yields no
   candidates. Most sets are pruned here, before their neighbourhoods are built.
2. Deduplicate identical sets, keeping the smallest id. Shingles unique to one remaining set then bound the size of
   its matches, which prunes below-threshold variants of a template without comparing them.
3. Fully index the remaining sets, allocate their budgets by cost, and probe the index.
4. Prune most remaining candidates with bitmap sketches, and verify the rest against their words.

When computing connected components, the members of a long posting list are first verified against one representative
only. Pairs within the resulting components need no probe, and for any other pair only the side in the smaller
component probes. A large cluster of near duplicates thus takes linear time, and each set just below the threshold
costs one bitmap comparison per cluster member.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.llm.blocks import store_word_blocks
from feira.llm.corpus import text_hash_key
from feira.llm.segment_index import (
    LEADING_SCHEMA,
    LINKS_SCHEMA,
    POSTINGS_SCHEMA,
    SCREENED_SCHEMA,
    SKETCHES_SCHEMA,
    SegmentIndex,
)
from feira.llm.segments import Similarity
from feira.llm.tally import map_with_key_counts
from feira.llm.tasks import map_batches
from feira.llm.workspace import MaterializedTable, Workspace, broadcast_if_small
from feira.operators.components import find_component_roots
from feira.operators.joins import lookup_join
from feira.storage.frames import materialize

# Posting lists at least this long are verified against a representative first. Affects performance only.
LARGE_COMPONENT_SIZE = 8


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in each near-duplicate component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one shingle;
    a null or blank text has none and matches nothing. The result has one row per id: null ids are dropped, and if
    rows with the same id differ, the text with the greatest ``text_hash_key`` is used. Other columns are ignored,
    and empty input returns an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(
            workspace, docs, Similarity(shingle_words, Fraction(str(threshold)))
        )
        initial_roots = find_component_roots(
            join.verified(join.crowd_pairs()).select("doc_id", "other_id")
        )
        edges = join.verified(join.candidates(initial_roots)).select(
            "doc_id", "other_id"
        )
        roots = find_component_roots(edges.union(initial_roots)).withColumnRenamed(
            "node", "set_id"
        )
        members = lookup_join(join.members, roots, "set_id")
        return materialize(
            members.select(
                "doc_id",
                "n_shingles",
                *alias_columns(component_id=F.coalesce("root", "set_id")),
            )
        )[0]


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have ``doc_id``, ``other_id``, ``shared`` (intersection size) and ``total`` (union size). The mapping has
    ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set. Pairs refer to sets by ``set_id``.
    Nulls, blank texts and duplicate ids are handled as in ``find_near_duplicate_components``.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _JaccardJoin(
            workspace, docs, Similarity(shingle_words, Fraction(str(threshold)))
        )
        pairs = join.verified(join.candidates())
        return (
            materialize(pairs)[0],
            materialize(join.members.select("doc_id", "n_shingles", "set_id"))[0],
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per near-duplicate component: the one with the smallest id, with all its columns."""
    components = find_near_duplicate_components(docs, shingle_words, threshold)
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    keyed_docs = docs.select(
        "doc_id", *alias_columns(key=text_hash_key(), whole=F.struct("*"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("key"))
    )
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(canonical_ids, "doc_id", "semi")
        .select("whole.*")
    )


class _JaccardJoin:
    """The stages of one similarity join. The constructor prefilters the corpus, so later stages see only candidate sets."""

    def __init__(self, workspace: Workspace, docs: DataFrame, similarity: Similarity):
        if not 0.5 <= similarity.threshold <= 1 or similarity.shingle_words < 1:
            raise ValueError(
                "The threshold must lie between 0.5 and 1, and a shingle must have a word."
            )
        self._work = workspace
        self._index = SegmentIndex(similarity)
        texts = docs.select(
            *alias_columns(doc_id=F.col("doc_id").cast("long"), key=text_hash_key()),
            "text",
        ).dropna(subset="doc_id")
        members = self._screen(texts)
        self.members = members.rows
        candidate_sets = broadcast_if_small(
            members.rows.filter(_is_candidate_set()), 64 * members.facts["open"]
        )
        candidate_texts = lookup_join(
            texts, candidate_sets, ["doc_id", "key"], "inner"
        ).select("doc_id", "bands", "text")
        self._texts = workspace.store(candidate_texts.distinct()).rows
        self._blocks = self._with_size_limits(store_word_blocks(workspace, self._texts))

    def _screen(self, texts: DataFrame) -> MaterializedTable:
        """Return each document with its ``set_id`` and a bitmask of the ``bands`` in which it may have a match."""
        with Workspace(texts.sparkSession) as scratch:
            blocks = store_word_blocks(scratch, texts)
            index = self._index
            screened = map_with_key_counts(
                scratch,
                blocks.rows,
                index.whole_segments,
                blocks.facts["words"],
                index.screen,
                SCREENED_SCHEMA,
            )
            deduped = (
                screened.groupBy("doc_id")
                .agg(F.max(F.struct(*screened.columns[1:])).alias("own"))
                .select("doc_id", "own.*")
            )
            deduped = scratch.store(deduped).rows
            set_ids = (
                deduped.filter("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("doc_id").alias("set_id"))
            )
            members = (
                lookup_join(deduped, set_ids, "digest")
                .withColumn("set_id", F.coalesce("set_id", "doc_id"))
                .drop("digest")
            )
            return self._work.store(members, open=F.count_if(_is_candidate_set()))

    def _with_size_limits(self, blocks: MaterializedTable) -> DataFrame:
        index = self._index
        schema = blocks.rows.drop("words").schema.toDDL()
        with_limits = map_with_key_counts(
            self._work,
            blocks.rows,
            index.shingles,
            blocks.facts["words"],
            index.limit_sizes,
            schema,
        )
        # Each block expands to millions of postings, so use one partition per block.
        return self._work.store(with_limits).rows.repartitionByRange(
            max(blocks.row_count, 1), "block"
        )

    def crowd_pairs(self) -> DataFrame:
        """Pair each member of a long posting list with its representative: the member with the least unique content."""
        postings = self._work.store(
            map_batches(self._blocks, self._index.leading, LEADING_SCHEMA)
        ).rows
        uniqueness = (F.col("size") / F.col("limit")).alias("own_share")
        representative = F.min(
            F.struct(
                uniqueness,
                *alias_columns(
                    other_id="doc_id", other_size="size", other_limit="limit"
                ),
            )
        )
        list_stats = postings.groupBy("signature").agg(
            *alias_columns(length=F.count("*"), leader=representative)
        )
        representatives = list_stats.filter(
            F.col("length") >= LARGE_COMPONENT_SIZE
        ).select("signature", "leader.*")
        pairs = lookup_join(postings, representatives, "signature", "inner").filter(
            _passes_size_filter()
        )
        return (
            pairs.filter(F.col("doc_id") != F.col("other_id"))
            .select("doc_id", "other_id")
            .distinct()
        )

    def candidates(self, known_roots: DataFrame | None = None) -> DataFrame:
        """Return candidate pairs: a superset of the similar pairs not already in the same component."""
        postings = self._shared_postings(known_roots)
        probes = self._work.store(_select_probe_postings(postings))
        probe_signatures = broadcast_if_small(
            probes.rows.select("signature").distinct(), 64 * probes.row_count
        )
        matched_postings = self._work.store(
            lookup_join(postings, probe_signatures, "signature", "semi")
        ).rows

        # Join probes to a posting list's roots rather than its members, so a component is never compared with itself.
        size_bounds = alias_columns(size=F.min("size"), limit=F.max("limit"))
        roots = _with_other_prefix(
            matched_postings.groupBy("signature", "whole", "root", "crowd").agg(
                *size_bounds
            ),
            "signature",
        )
        is_probe_side = F.array("crowd", "other_root") < F.array("other_crowd", "root")
        root_matches = lookup_join(
            probes.rows, roots, ["signature", "other_whole"], "inner"
        ).filter(is_probe_side)
        root_matches = (
            root_matches.filter(_passes_size_filter())
            .select("doc_id", "band", "other_root")
            .distinct()
        )

        join_keys = ["doc_id", "band"]
        sketches = self._work.store(
            map_batches(self._blocks, self._index.sketches, SKETCHES_SCHEMA)
        ).rows
        members = _with_other_prefix(
            matched_postings.select(*join_keys, "root")
            .distinct()
            .join(sketches, join_keys),
            "band",
        )
        pairs = lookup_join(
            lookup_join(root_matches, sketches, join_keys, "inner"),
            members,
            ["band", "other_root"],
            "inner",
        )
        pairs = pairs.filter(_passes_size_filter() & self._sketches_fit())
        return self._work.store(pairs.select("doc_id", "other_id").distinct()).rows

    def _sketches_fit(self) -> Column:
        numerator, denominator = self._index.similarity.threshold.as_integer_ratio()
        differing_bits = F.zip_with(
            "sketch",
            "other_sketch",
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        hamming_distance = F.aggregate(
            differing_bits, F.lit(0).cast("long"), lambda acc, bits: acc + bits
        )
        return hamming_distance * (denominator + numerator) <= (
            F.col("size") + F.col("other_size")
        ) * (denominator - numerator)

    def _shared_postings(self, known_roots: DataFrame | None) -> DataFrame:
        """Return postings that may match another component, with their list's ``wholes`` and ``deletions`` counts."""
        postings = map_batches(self._blocks, self._index.postings, POSTINGS_SCHEMA)
        if known_roots is None:
            postings = postings.withColumns(
                {"root": F.col("doc_id"), "crowd": F.lit(0)}
            )
        else:
            components = self._work.store(_with_component_sizes(known_roots))
            postings = postings.join(
                broadcast_if_small(components.rows, 32 * components.row_count),
                "doc_id",
                "left",
            )
            postings = postings.withColumn("root", F.coalesce("root", "doc_id")).fillna(
                {"crowd": 0}
            )
        list_stats = postings.groupBy("signature").agg(
            *alias_columns(
                wholes=F.count_if("whole"),
                deletions=F.count_if(~F.col("whole")),
                smallest=F.min("size"),
            ),
            *alias_columns(
                first_root=F.min("root"),
                last_root=F.max("root"),
                largest_crowd=F.max("crowd"),
            ),
        )
        list_stats = self._work.store(
            list_stats.filter("first_root < last_root AND wholes > 0").drop("last_root")
        )
        shared = lookup_join(postings, list_stats.rows, "signature", "inner").filter(
            F.col("smallest") <= F.col("limit")
        )
        shared = shared.withColumn(
            "may_probe", F.expr("largest_crowd > crowd OR first_root < root")
        )
        shared = self._work.store(
            shared.drop("smallest", "first_root", "largest_crowd")
        ).rows
        list_stats.discard()
        return shared

    def verified(self, pairs: DataFrame) -> DataFrame:
        left_texts = self._texts.select("doc_id", F.col("text").cast("binary"))
        right_texts = left_texts.toDF("other_id", "other_text")
        with_texts = lookup_join(
            lookup_join(pairs, right_texts, "other_id", "inner"),
            left_texts,
            "doc_id",
            "inner",
        )
        return map_batches(with_texts, self._index.verify, LINKS_SCHEMA)


def _is_candidate_set() -> Column:
    return (F.col("doc_id") == F.col("set_id")) & (F.col("bands") != 0)


def _with_component_sizes(roots: DataFrame) -> DataFrame:
    """Return each component member, roots included, with the number of sets under its ``root`` as ``crowd``."""
    sizes = roots.groupBy("root").agg(F.count("*").alias("crowd"))
    members = lookup_join(roots, sizes, "root", "inner").withColumnRenamed(
        "node", "doc_id"
    )
    return members.unionByName(sizes.withColumn("doc_id", F.col("root")))


def _with_other_prefix(df: DataFrame, join_key: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            name: f"other_{name.removeprefix('doc_')}"
            for name in df.columns
            if name != join_key
        }
    )


def _passes_size_filter() -> Column:
    return (F.col("other_size") <= F.col("limit")) & (
        F.col("size") <= F.col("other_limit")
    )


def _select_probe_postings(postings: DataFrame) -> DataFrame:
    """Select each set's probe postings by dropping its ``spare`` most expensive budget units in each band.

    The cost of a segment's first unit is the number of other sets with an identical segment. The cost of the second is
    the number that differ there by one shingle. The second unit requires the first, so if it is cheaper the two costs
    are averaged. Segments with no candidates have zero cost and need no probe.
    """
    is_whole = F.col("whole")
    set_columns = ["doc_id", "band", "root", "crowd", "size", "limit"]
    segments = (
        postings.filter("may_probe")
        .repartition("doc_id")
        .groupBy(*set_columns, "spare", "segment")
    )
    segments = segments.agg(
        F.sum(F.when(is_whole, F.col("wholes") - 1).otherwise(0)).alias("equal"),
        F.sum(F.when(is_whole, F.col("deletions")).otherwise(F.col("wholes"))).alias(
            "near"
        ),
        F.collect_list(F.struct("signature", "whole")).alias("postings"),
    )
    mean_cost = (F.col("equal") + F.col("near")) / 2
    cost = F.when(F.col("unit") == 1, F.least("equal", mean_cost)).otherwise(
        F.greatest("near", mean_cost)
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        cost.desc(), "segment", F.desc("unit")
    )
    units = segments.withColumn("unit", F.explode(F.lit([1, 2])))
    units = units.withColumn("place", F.row_number().over(cost_window))
    selected_units = units.filter(
        (F.col("place") > F.col("spare"))
        & (F.element_at(F.array("equal", "near"), F.col("unit")) > 0)
    )
    probes = selected_units.select(*set_columns, "unit", F.inline("postings")).filter(
        is_whole | (F.col("unit") == 2)
    )
    return probes.select(
        *set_columns,
        "signature",
        *alias_columns(other_whole=(F.col("unit") == 1) | ~is_whole),
    )
