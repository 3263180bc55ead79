"""Customer identity resolution: link customer ids by shared contact details, or by name and address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import all_of, alias_columns
from feira.functions.text import normalize_email, plain_words, trimmed, null_if_empty
from feira.operators.components import find_component_roots
from feira.operators.joins import lookup_join
from feira.operators.similarity import group_by_single_typo
from feira.sources.tables import read_table, ensure_min_partitions
from feira.storage.frames import materialize

# An e-mail or phone shared by more customers than this is treated as a placeholder, such as a shop's own number.
MAX_IDENTIFIER_HOLDERS = 100

# Optional trunk prefix and country code before the 10 or 11 digits of area code and subscriber number.
DIALLING_PREFIX = r"^0*(?:55)?0?(?=[0-9]{10,11}$)"

# The postal part of an address ends with its last " - state, zip prefix"; coordinates and delivery notes may follow.
POSTAL_ADDRESS_PATTERN = r"(?sU)\A(.*-\s*+(\p{L}{2}\s*+,\s*+[0-9]{4,5}))(?![0-9])"

MATCH_COLUMNS = ["name", "address", "district"]


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = MAX_IDENTIFIER_HOLDERS
) -> DataFrame:
    """Cluster customer ids into people and households using connected components over shared e-mails and phones.

    Each shared e-mail or phone is a node, identified by its smallest customer id (its anchor), and a
    customer who has both adds an edge between the two. Only these edges are iterated over, and there
    are far fewer of them than customers.
    """
    identifiers = {
        "email": null_if_empty(normalize_email("email")),
        "phone": null_if_empty(trimmed("phone_number")),
    }
    with_anchors = customers = read_table(spark, data_dir, "customer_pii").select(
        "customer_id", *alias_columns(**identifiers)
    )
    for identifier in identifiers:
        anchors = (
            customers.groupBy(identifier)
            .agg(
                F.min("customer_id").alias(f"{identifier}_anchor"),
                F.count("*").alias("holders"),
            )
            .filter(F.col("holders").between(2, max_holders))
        )
        with_anchors = lookup_join(with_anchors, anchors, identifier).drop(
            identifier, "holders"
        )
    with_anchors, _ = materialize(with_anchors)

    roots = find_component_roots(with_anchors.select("email_anchor", "phone_anchor"))
    nodes = with_anchors.select(
        "customer_id",
        F.coalesce("email_anchor", "phone_anchor", "customer_id").alias("node"),
    )
    members = lookup_join(nodes, roots, "node").select(
        "customer_id", F.coalesce("root", "node").alias("cluster_id")
    )
    members, _ = materialize(members)
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id", match_nulls=True).select(
        "customer_id", "cluster_id", "cluster_size"
    )


def customer_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customer records that share neither e-mail nor phone.

    Names and full postal addresses are compared ignoring case, accents and punctuation. Two records with the
    same state and zip prefix match if one field is equal and the other differs by at most one typo. Records that
    all match each other form a group. In each of its groups, a record is paired with the first earlier record
    that shares no contact details with it. Every record with such a match is therefore paired, and a large set of
    duplicates yields one row per record rather than every pair. ``similarity`` ranges from 0 to 1.
    """
    records, _ = materialize(
        _normalize_records(
            ensure_min_partitions(read_table(spark, data_dir, "customer_pii"))
        )
    )
    records = records.filter("name != '' AND address != ''")
    pairs = _pair_with_first_unlinked(_build_match_groups(records))

    fields = records.select("customer_id", "name", "address")
    matched_fields = fields.toDF(*(f"matched_{column}" for column in fields.columns))
    name_edits, address_edits = (
        F.levenshtein(column, f"matched_{column}", 2) for column in ("name", "address")
    )
    similarity = 1 - (name_edits + address_edits) / (
        F.length("name") + F.length("address")
    )
    return (
        lookup_join(
            lookup_join(pairs, matched_fields, "matched_customer_id", "inner"),
            fields,
            "customer_id",
            "inner",
        )
        .select(
            *pairs.columns,
            *alias_columns(
                name_edits=name_edits,
                address_edits=address_edits,
                similarity=similarity,
            ),
        )
        .filter("name_edits >= 0 AND address_edits >= 0")
    )


def _build_match_groups(records: DataFrame) -> DataFrame:
    """Return (``group``, ``record``) rows, grouping records whose spellings are identical or one typo apart."""
    spellings, _ = materialize(
        records.groupBy(MATCH_COLUMNS).agg(
            *alias_columns(spelling=F.min("customer_id"), uses=F.count("*"))
        )
    )
    # Two blocking passes per spelling: compare names blocked by address, and addresses blocked by name and district.
    blocking_passes = F.stack(
        F.lit(2), "address", "name", F.concat_ws("@", "name", "district"), "address"
    )
    candidates = spellings.select("spelling", blocking_passes.alias("same", "similar"))
    typo_groups = group_by_single_typo(candidates, "same", "similar", "spelling")
    groups = typo_groups.union(
        spellings.filter("uses > 1").select("spelling", F.xxhash64("spelling"))
    )
    members = lookup_join(
        lookup_join(records, spellings, MATCH_COLUMNS, "inner"),
        groups,
        "spelling",
        "inner",
    )
    return materialize(
        members.select(
            "group", F.struct("customer_id", "email", "phone").alias("record")
        )
    )[0]


def _pair_with_first_unlinked(members: DataFrame) -> DataFrame:
    """Pair each record with the first earlier record in its group that shares neither its e-mail nor its phone.

    Five candidates per group cover every record. A record that shares the first record's e-mail is paired with
    the first record with a different e-mail or, if it shares that candidate's phone, with the first record that
    differs in both. The same applies with e-mail and phone swapped.
    """

    def differs(field: str, other: Column) -> Column:
        return ~(F.col("record")[field] == other[field]).eqNullSafe(True)

    def find_first_differing(**references: str) -> Column:
        return F.min(
            F.when(
                all_of(
                    differs(field, F.col(column))
                    for field, column in references.items()
                ),
                F.col("record"),
            )
        )

    steps = [
        {"first": F.min("record")},
        {
            "other_email": find_first_differing(email="first"),
            "other_phone": find_first_differing(phone="first"),
        },
        {
            "then_other_phone": find_first_differing(
                email="first", phone="other_email"
            ),
            "then_other_email": find_first_differing(
                phone="first", email="other_phone"
            ),
        },
    ]
    with_candidates, candidate_columns = members, []
    for step in steps:
        candidates, _ = materialize(
            with_candidates.groupBy("group", *candidate_columns).agg(
                *alias_columns(**step)
            )
        )
        with_candidates = lookup_join(members, candidates, "group", "inner")
        candidate_columns = [*candidate_columns, *step]
    unlinked = F.filter(
        F.array(*candidate_columns),
        lambda other: differs("email", other) & differs("phone", other),
    )
    pairs = with_candidates.select(
        "record.customer_id",
        F.array_min(unlinked["customer_id"]).alias("matched_customer_id"),
    )
    return pairs.filter("matched_customer_id < customer_id").distinct()


def _normalize_records(customer_pii: DataFrame) -> DataFrame:
    address_text = F.regexp_replace("home_address", r"\(Lat:[^()]*+\)", "")
    postal_address, district = (
        F.regexp_extract(address_text, POSTAL_ADDRESS_PATTERN, group)
        for group in (1, 2)
    )
    return customer_pii.select(
        "customer_id",
        *alias_columns(
            name=plain_words("real_name"),
            address=plain_words(
                F.coalesce(null_if_empty(postal_address), address_text)
            ),
            district=plain_words(district),
            email=null_if_empty(normalize_email("email")),
            phone=null_if_empty(
                F.regexp_replace(
                    F.regexp_replace("phone_number", "[^0-9]", ""), DIALLING_PREFIX, ""
                )
            ),
        ),
    )
