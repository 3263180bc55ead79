"""Data quality rules for the raw tables and staging views."""

from collections.abc import Mapping, Sequence
from functools import partial

from feira.models.entities import ESTIMATED_DELIVERY_DATE, PURCHASED_AT
from feira.models.lineage import MODELS
from feira.quality.checks import Check, ColumnRef, CheckType, Stage

# Values the source systems are expected to send, by column.
ACCEPTED_VALUES = {
    "order_status": (
        "approved",
        "canceled",
        "created",
        "delivered",
        "invoiced",
        "processing",
        "shipped",
        "unavailable",
    ),
    "payment_type": ("boleto", "credit_card", "debit_card", "not_defined", "voucher"),
    "seller_state": (
        "AC",
        "AL",
        "AM",
        "AP",
        "BA",
        "CE",
        "DF",
        "ES",
        "GO",
        "MA",
        "MG",
        "MS",
        "MT",
        "PA",
        "PB",
        "PE",
        "PI",
        "PR",
        "RJ",
        "RN",
        "RO",
        "RR",
        "RS",
        "SC",
        "SE",
        "SP",
        "TO",
    ),
    "review_score": (1, 2, 3, 4, 5),
    "source_currency": ("BRL",),
    "target_currency": ("USD",),
}

# Raw columns that store timestamps as strings and counts as floats.
STRING_TIMESTAMP_COLUMNS = {
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
FLOAT_COUNT_COLUMNS = {
    "products": (
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
    )
}


def expect(
    stage: Stage,
    relation: str,
    key: str | None = None,
    not_null: Sequence[str] = (),
    accepted: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build the checks for a raw table or model.

    ``key`` must be unique and not null. ``parents`` maps each foreign key column to its parent relation,
    or to ``"relation.column"`` if the referenced column has a different name.
    """
    table = MODELS[relation].source_table if relation in MODELS else relation
    unique_type = CheckType.UNIQUE
    relationship_type = CheckType.RELATIONSHIPS
    if stage == Stage.CONSTRAINT:
        unique_type = CheckType.PRIMARY_KEY
        relationship_type = CheckType.FOREIGN_KEY

    def build_check(check_type: CheckType, column: str, **kwargs) -> Check:
        return Check(stage, table, check_type, ColumnRef(relation, column), **kwargs)

    checks = (
        [build_check(CheckType.NOT_NULL, key), build_check(unique_type, key)]
        if key
        else []
    )
    checks += [build_check(CheckType.NOT_NULL, column) for column in not_null]
    checks += [
        build_check(CheckType.ACCEPTED_VALUES, column, accepted=ACCEPTED_VALUES[column])
        for column in accepted
    ]
    for column, parent in (parents or {}).items():
        parent_relation, _, parent_column = parent.partition(".")
        checks.append(
            build_check(
                relationship_type,
                column,
                parent=ColumnRef(parent_relation, parent_column or column),
            )
        )
    return checks


source = partial(expect, Stage.SOURCE)
staging = partial(expect, Stage.STAGING)
constraint = partial(expect, Stage.CONSTRAINT)

SOURCE_CHECKS = (
    *source("customer_pii", key="customer_id"),
    *source(
        "geolocation",
        not_null=["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
    ),
    *source(
        "raw_orders",
        key="order_id",
        not_null=["customer_id", "order_status", PURCHASED_AT, ESTIMATED_DELIVERY_DATE],
        accepted=["order_status"],
    ),
    *source(
        "order_items",
        not_null=[
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
        ],
        parents={"seller_id": "sellers"},
    ),
    *source(
        "order_payments",
        not_null=[
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        ],
        parents={"order_id": "raw_orders"},
    ),
    *source(
        "order_reviews",
        not_null=[
            "review_id",
            "order_id",
            "review_score",
            "review_creation_date",
            "review_answer_timestamp",
        ],
        parents={"order_id": "raw_orders"},
    ),
    *source("products", key="product_id"),
    *source(
        "sellers",
        key="seller_id",
        not_null=["seller_zip_code_prefix", "seller_state"],
        accepted=["seller_state"],
    ),
    *source(
        "category_translation",
        key="product_category_name",
        not_null=["product_category_name_english"],
    ),
    *source(
        "exchange_rates",
        key="rate_date",
        not_null=["exchange_rate"],
        accepted=["source_currency", "target_currency"],
    ),
)

STAGING_CHECKS = (
    *staging("stg_customer_pii", key="customer_id"),
    *staging("stg_geolocation", not_null=["geolocation_zip_code_prefix"]),
    *staging("stg_order", key="order_id", accepted=["order_status"]),
    *staging(
        "stg_order_items", key="order_item_sk", not_null=["price", "freight_value"]
    ),
    *staging(
        "stg_order_payments",
        key="payment_sk",
        not_null=["payment_value"],
        accepted=["payment_type"],
    ),
    *staging("stg_order_reviews", not_null=["review_score"], accepted=["review_score"]),
    *staging("stg_products", key="product_id"),
    *staging("stg_sellers", key="seller_id", not_null=["seller_zip_code_prefix"]),
    *staging("stg_product_category_translation", key="product_category_name"),
    *staging("stg_exchange_rates", not_null=["date"]),
)

# Detect values that staging would convert to null. These checks run on the raw rows, which still have the originals.
CONVERSION_CHECKS = tuple(
    Check(Stage.STAGING, table, check_type, ColumnRef(table, column))
    for check_type, tables in (
        (CheckType.VALID_TIME, STRING_TIMESTAMP_COLUMNS),
        (CheckType.WHOLE_NUMBER, FLOAT_COUNT_COLUMNS),
    )
    for table, columns in tables.items()
    for column in columns
)

# These failures are reported as errors but don't block a mart, because the counts are only product listing metadata.
NON_BLOCKING_CHECK_TYPES = frozenset({CheckType.WHOLE_NUMBER})

# Primary and foreign key constraints on the staging views.
CONSTRAINTS = (
    *constraint("stg_customer_pii", key="customer_id"),
    *constraint(
        "stg_order", key="order_id", parents={"customer_id": "stg_customer_pii"}
    ),
    *constraint(
        "stg_order_items",
        key="order_item_sk",
        parents={
            "order_id": "stg_order",
            "product_id": "stg_products",
            "seller_id": "stg_sellers",
        },
    ),
    *constraint(
        "stg_order_payments", key="payment_sk", parents={"order_id": "stg_order"}
    ),
    *constraint("stg_order_reviews", parents={"order_id": "stg_order"}),
    *constraint(
        "stg_sellers",
        key="seller_id",
        parents={
            "seller_zip_code_prefix": "stg_geolocation.geolocation_zip_code_prefix",
            "seller_city": "stg_geolocation.city",
            "seller_state": "stg_geolocation.state",
        },
    ),
)

# All accepted-value and foreign key checks on the raw tables, used for the detailed findings.
ACCEPTED_VALUE_CHECKS = (
    *source("raw_orders", accepted=["order_status"]),
    *source("sellers", accepted=["seller_state"]),
    *source("order_payments", accepted=["payment_type"]),
    *source("order_reviews", accepted=["review_score"]),
    *source("exchange_rates", accepted=["source_currency", "target_currency"]),
)
RELATIONSHIPS = (
    *source("raw_orders", parents={"customer_id": "customer_pii"}),
    *source(
        "order_items",
        parents={
            "order_id": "raw_orders",
            "product_id": "products",
            "seller_id": "sellers",
        },
    ),
    *source("order_payments", parents={"order_id": "raw_orders"}),
    *source("order_reviews", parents={"order_id": "raw_orders"}),
    *source("products", parents={"product_category_name": "category_translation"}),
)
