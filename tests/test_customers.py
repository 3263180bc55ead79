"""Tests for customer exports, identity resolution and privacy. All personal data and secrets are synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feira.customers.addresses import CUSTOMER_FILE, customer_address_enrich
from feira.customers.crm import AUDIENCE_FILE, crm_winback_audience
from feira.customers.identity import customer_fuzzy_match, customer_identity_clusters
from feira.defaults import PLACEHOLDER_EMAILS
from feira.functions.hashing import hmac_pads
from feira.models import staging
from feira.models.entities import COMMENT_COLUMNS, ShopEntities
from feira.privacy.generalisation import customers_k_anonymous
from feira.privacy.pseudonyms import customers_keyed_pseudonyms, with_keyed_pseudonyms
from feira.privacy.redaction import redact_comments, reviews_redacted
from feira.privacy.retention import crm_contact_retention
from feira.sources.csv_files import BYTE_ORDER_MARK
from feira.sources.tables import read_table
from feira.storage.warehouse import Layer
from tests.sound import make_customer, order, make_review, make_valid_tables
from tests.support import (
    read_csv_text,
    get_last_run_record,
    get_query_plan,
    create_raw_df,
    count_tuples,
    write_table,
    write_tables,
)


def test_customer_export_has_bom_and_records_row_counts(spark, sound, warehouse):
    customer_address_enrich(spark, sound, warehouse)
    assert read_csv_text(
        warehouse.folder(Layer.RESTRICTED, CUSTOMER_FILE)
    ).splitlines() == [
        f"{BYTE_ORDER_MARK}customer_id,home_address,original_city,original_state",
        '"c1","Rua A, nan - nan, 01037 (Lat: -23.50000, Lng: -46.60000)",,',
    ]
    expected_counts = {
        "customers": "1",
        "points": "2",
        "prefixes": "1",
        "written_rows": "1",
    }
    assert get_last_run_record(warehouse, "customer_address_enrich") == expected_counts


def test_address_enrichment_requires_customers_but_not_geolocation(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_customers"):
        customer_address_enrich(spark, str(tmp_path))
    write_table(
        tmp_path / "raw_customers.parquet",
        "raw_customers",
        make_valid_tables()["raw_customers"],
    )
    assert (
        customer_address_enrich(spark, str(tmp_path)).first().home_address
        == "Rua A, nan - nan, 01037"
    )


def test_winback_audience_is_exported_to_restricted_layer(spark, warehouse, tmp_path):
    orders = [
        order(
            order_id,
            order_status="delivered",
            order_purchase_timestamp=datetime(2024, 1, 1),
        )
        for order_id in "ab"
    ]
    crm_winback_audience(
        spark,
        write_tables(tmp_path, customer_pii=[make_customer("c1")], raw_orders=orders),
        warehouse,
    )
    assert read_csv_text(
        warehouse.folder(Layer.RESTRICTED, AUDIENCE_FILE)
    ).splitlines() == [
        "email,real_name,phone_number,order_count,last_purchase_at,total_paid",
        '"c1@correio.example","Ana Sá","(00) 90000-0001",2,2024-01-01 00:00:00Z,0.00',
    ]


def test_identity_clusters_are_transitive_and_ignore_placeholders(spark, tmp_path):
    linked_rows = [
        make_customer(
            f"a{n:02}", email=f"{n // 2}@x.test", phone_number=f"{(n + 1) // 2}"
        )
        for n in range(12)
    ]
    placeholder_rows = [
        make_customer(f"b{n}", email="none@x.test", phone_number=" ") for n in range(4)
    ]
    swapped_rows = [make_customer("c", email="1", phone_number="1@x.test")]
    data_dir = write_tables(
        tmp_path, customer_pii=linked_rows + placeholder_rows + swapped_rows
    )
    clusters_df = customer_identity_clusters(spark, data_dir, max_holders=3).select(
        "cluster_id", "cluster_size"
    )
    assert count_tuples(clusters_df) == {("a00", 12): 12} | {
        (row["customer_id"], 1): 1 for row in placeholder_rows + swapped_rows
    }


def test_fuzzy_match_tolerates_typos_but_requires_similar_name_and_address(
    spark, tmp_path
):
    base_address = "Rua das Flores, 12, São Paulo - SP, 01037"
    records = {
        "a original": ("Ana Maria Sá", base_address),
        "b respelled": (
            " ANA MARIA SA",
            "rua das flores 12,\nsao paulo - sp, 01037 (Lat: -23.5, Lng: -46.6) fundos",
        ),
        "c name typo": ("Ana Mraia Sá", base_address),
        "d street typo": ("Ana Maria Sá", base_address.replace("Flores", "Flres")),
        "e housemate": ("Rui Sá", base_address),
        "f namesake": ("Ana Maria Sá", "Avenida Sul, 7, Rio - RJ, 20000"),
        "g nameless": (None, base_address),
    }
    rows = [
        make_customer(
            customer_id, real_name=name, home_address=address, phone_number=str(i)
        )
        for i, (customer_id, (name, address)) in enumerate(records.items())
    ]
    rows.append(rows[0] | {"customer_id": "h known by e-mail", "phone_number": None})
    matches_df = customer_fuzzy_match(
        spark, write_tables(tmp_path, customer_pii=rows)
    ).drop("similarity")
    edit_distances = {
        "b respelled": (0, 0),
        "c name typo": (2, 0),
        "d street typo": (0, 1),
    }
    expected = [
        (customer_id, "a original", *edit_distances[customer_id])
        for customer_id in edit_distances
    ] + [("h known by e-mail", "b respelled", 0, 0)]
    assert count_tuples(matches_df) == Counter(expected)


def test_fuzzy_match_compares_full_addresses_and_skips_pairs_with_shared_contacts(
    spark, tmp_path
):
    def make_record(
        customer_id: str,
        name: str,
        street: str = "Rua Um, 1",
        location: str = "Manaus - AM, 69000",
        **contact,
    ) -> dict:
        return make_customer(
            customer_id,
            real_name=name,
            home_address=f"{street}, {location}",
            **{"phone_number": None} | contact,
        )

    long_street = "Rua " + "abcdefghij" * 5000
    rows = [
        make_record("flat 1", "Jose Silva", "Rua Um, 10, ap 1201"),
        make_record(
            "flat 2", "Jose Silva", "Rua Um, 10, ap 1201", "Pelotas - RS, 96000"
        ),
        make_record("trio a", "Xarla Dias", email="carla@x.test"),
        make_record("trio b", "Carla Diaz"),
        make_record("trio c", "Carla Dias", email="carla@x.test"),
        make_record("landline 1", "Bento Reis", phone_number="+55 (11) 3000-0001"),
        make_record("landline 2", "Bento Reis", phone_number="(11) 3000-0001"),
        make_record("long 1", "Lia Luz", long_street),
        make_record("long 2", "Lia Luz", long_street + "k"),
    ]
    rng = random.Random(1)
    same_name_rows = [
        make_record(
            f"crowd {n:03}",
            "Rui Paz",
            email=rng.choice([None, *"aab"]),
            phone_number=rng.choice([None, *"1123"]),
        )
        for n in range(200)
    ]

    def share_no_contact(left: dict, right: dict) -> bool:
        return all(
            left[column] is None or left[column] != right[column]
            for column in ("email", "phone_number")
        )

    expected = [("trio c", "trio b"), ("long 2", "long 1")]
    for i, row in enumerate(same_name_rows):
        candidates = [
            earlier_row
            for earlier_row in same_name_rows[:i]
            if share_no_contact(row, earlier_row)
        ]
        expected += [
            (row["customer_id"], candidate["customer_id"])
            for candidate in candidates[:1]
        ]
    matches_df = customer_fuzzy_match(
        spark, write_tables(tmp_path, customer_pii=rows + same_name_rows)
    )
    assert count_tuples(
        matches_df.select("customer_id", "matched_customer_id")
    ) == Counter(expected)


def test_fuzzy_match_precision_and_recall_without_contact_data(spark, sample, tmp_path):
    entities = ShopEntities(spark, sample)
    null_string = F.lit(None).cast("string")
    masked_df = entities.table("customer_pii").withColumns(
        {"email": null_string, "phone_number": null_string}
    )
    masked_df.write.parquet(f"{tmp_path}/customer_pii.parquet")
    emails = dict(entities.people().collect())
    email_counts = Counter(emails.values())
    placeholder = email_counts.most_common(1)[0][0]
    ground_truth = {
        customer_id: email
        for customer_id, email in emails.items()
        if email != placeholder
    }

    matches = (
        customer_fuzzy_match(spark, str(tmp_path))
        .select("customer_id", "matched_customer_id")
        .collect()
    )
    is_correct = [
        ground_truth[left] == ground_truth[right]
        for left, right in matches
        if left in ground_truth and right in ground_truth
    ]
    assert sum(is_correct) / len(is_correct) > 0.85
    assert (
        sum(is_correct) / (len(ground_truth) - len(set(ground_truth.values()))) > 0.75
    )


def test_secret_is_required_for_warehouse_writes_and_absent_from_query_plans(
    spark, sound, warehouse
):
    with pytest.raises(ValueError, match="secret"):
        customers_keyed_pseudonyms(spark, sound, warehouse)
    secret = b"not-a-real-secret"
    plan = get_query_plan(
        with_keyed_pseudonyms(read_table(spark, sound, "customer_pii"), secret),
        "extended",
    ).lower()
    assert not any(key.hex()[:16] in plan for key in (secret, *hmac_pads(secret)))


def test_redaction_scans_entire_message(spark):
    filler = "x" * 200_000
    expected = {
        "fale com Ana.Sá+1@correio.example ou (00) 90000-0001": "fale com [email] ou [phone]",
        "+55 (00) 90000-0001/5500900000001": "[phone]/[phone]",
        "nota 10, pedido 12345, R$ 1.299,00 @loja": "nota 10, pedido 12345, R$ 1.299,00 @loja",
        f"{filler} a@b.test": f"{filler} [email]",
    }
    reviews = [
        make_review(i, review_comment_message=message)
        for i, message in enumerate(expected)
    ]
    redacted_rows = (
        redact_comments(create_raw_df(spark, "order_reviews", reviews))
        .orderBy("line_no")
        .collect()
    )
    assert [row.review_comment_message for row in redacted_rows] == list(
        expected.values()
    )
    assert [(row.emails_hidden, row.phones_hidden) for row in redacted_rows] == [
        (1, 1),
        (0, 2),
        (0, 0),
        (1, 0),
    ]


def test_redaction_masks_full_phone_numbers_and_preserves_dates_and_times(spark):
    phones = [
        "99876-5432",
        "3000 0001",
        "(11) 99876 - 5432",
        "11\xa099876\xa05432",
        "+55 11 9 9876.5432",
        "0" * 30,
    ]
    non_phones = [
        "2024-03-05 14:30",
        "05/03/2024 14:30:59",
        "safra 2023-2024",
        "CEP 01037-010",
        "R$ 12.345,67",
    ]
    expected = {f"ligue {phone}, ok?": "ligue [phone], ok?" for phone in phones} | {
        text: text for text in non_phones
    }
    expected["11998765432 11912345678"] = "[phone] [phone]"
    expected["2024-03-05 14:30 99876-5432"] = "2024-03-05 14:30 [phone]"
    reviews = [
        make_review(i, review_comment_message=message)
        for i, message in enumerate(expected)
    ]
    redacted_rows = (
        redact_comments(create_raw_df(spark, "order_reviews", reviews))
        .orderBy("line_no")
        .collect()
    )
    assert [row.review_comment_message for row in redacted_rows] == list(
        expected.values()
    )


def test_redacted_mart_matches_review_mart_except_for_redactions(spark, data_dir):
    redacted_df = reviews_redacted(spark, data_dir)
    original_df = staging.order_reviews(read_table(spark, data_dir, "order_reviews"))
    assert count_tuples(
        redacted_df.select(*original_df.columns).drop(*COMMENT_COLUMNS)
    ) == count_tuples(original_df.drop(*COMMENT_COLUMNS))
    assert count_tuples(
        redacted_df.filter("emails_hidden + phones_hidden = 0").select(
            *original_df.columns
        )
    ) <= count_tuples(original_df)
    assert redacted_df.filter(
        F.concat_ws(" ", *COMMENT_COLUMNS).rlike(r"\w@\w|9[0-9]{4}[- ]?[0-9]{4}")
    ).isEmpty()


def test_customers_without_email_do_not_count_towards_k_anonymity(spark, tmp_path):
    location = {
        "customer_zip_code_prefix": "01037",
        "customer_city": "São Paulo",
        "customer_state": "SP",
    }
    customers = [
        make_customer(
            str(n), email=[None, " ", PLACEHOLDER_EMAILS[0], "ana@x.test"][n % 4]
        )
        for n in range(40)
    ]
    customer_locations = [
        location | {"customer_id": row["customer_id"]} for row in customers
    ]
    data_dir = write_tables(
        tmp_path, customer_pii=customers, raw_customers=customer_locations
    )
    assert count_tuples(
        customers_k_anonymous(spark, data_dir, min_people=2).select("place_level")
    ) == {("none",): 40}


def test_retention_links_any_number_of_records_by_email_but_not_by_placeholder(
    spark, tmp_path
):
    customers = [make_customer(f"loyal {n}", email="ana@x.test") for n in range(10_000)]
    customers += [
        make_customer(f"unknown {n}", email=PLACEHOLDER_EMAILS[0]) for n in range(3)
    ]
    orders = [order("o1", customer_id="loyal 7"), order("o2", customer_id="unknown 0")]
    retention_df = crm_contact_retention(
        spark, write_tables(tmp_path, customer_pii=customers, raw_orders=orders)
    )
    assert count_tuples(retention_df.filter("erased").select("customer_id")) == Counter(
        [("unknown 1",), ("unknown 2",)]
    )


def test_published_locations_satisfy_k_anonymity(spark, sample):
    locations_df = customers_k_anonymous(spark, sample, min_people=3).filter(
        "place_level != 'none'"
    )
    groups = (
        locations_df.join(ShopEntities(spark, sample).people(), "customer_id", "left")
        .groupBy("place_level", "state", "city", "zip_prefix")
        .agg(F.count_distinct("email").alias("people"))
        .collect()
    )
    assert {group.place_level for group in groups} == {"zip", "city", "state"}
    assert min(group.people for group in groups) == 3


def test_recent_order_retains_all_records_for_same_person(spark, tmp_path):
    emails = {
        "recent": "ana@x.test",
        "same person": " ANA@x.test",
        "lapsed": "rui@x.test",
        "never ordered": None,
    }
    orders = [
        order("o1", customer_id="recent"),
        order(
            "o2", customer_id="lapsed", order_purchase_timestamp=datetime(2023, 1, 1)
        ),
    ]
    customers = [
        make_customer(customer_id, email=email) for customer_id, email in emails.items()
    ]
    retention_df = crm_contact_retention(
        spark, write_tables(tmp_path, customer_pii=customers, raw_orders=orders)
    )
    assert {
        row.customer_id: (row.real_name, row.erased) for row in retention_df.collect()
    } == {
        "recent": ("Ana Sá", False),
        "same person": ("Ana Sá", False),
        "lapsed": (None, True),
        "never ordered": (None, True),
    }
