"""Export all records held about a person to fulfill a data subject access request (DSAR)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import PLACEHOLDER_EMAILS
from feira.functions.text import normalize_personal_email
from feira.models.entities import ShopEntities
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.storage.frames import materialize
from feira.storage.warehouse import Layer, Warehouse

# Maps each table that holds personal records to its record count column in the export.
COUNT_COLUMN_BY_TABLE = {
    "customer_pii": "customer_count",
    "raw_customers": "address_count",
    "raw_orders": "order_count",
    "order_items": "item_count",
    "order_payments": "payment_count",
    "order_reviews": "review_count",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def customer_data_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Write one JSON document to the restricted layer for each person in ``erasure_requests``, with all their records.

    People are identified by email, excluding the ``placeholders``. Records are deduplicated. The IDs of unmatched
    requests are written to ``audit.unmatched_data_requests``.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    shop = ShopEntities(spark, data_dir)
    person_key = normalize_personal_email("email", placeholders).alias("person")
    requests_df = shop.table("erasure_requests").select("request_id", person_key)
    all_customers_df = shop.table("customer_pii").select("customer_id", person_key)
    customers_df, _ = materialize(
        lookup_join(
            all_customers_df, requests_df.select("person").distinct(), "person", "semi"
        )
    )
    orders_df = lookup_join(
        shop.table("raw_orders"), customers_df, "customer_id", "inner"
    ).select("order_id", "person")
    orders_df, _ = materialize(orders_df.distinct())

    def get_json_records(table: str) -> DataFrame:
        df = shop.table(table)
        person_lookup_df, join_key = (
            (customers_df, "customer_id")
            if "customer_id" in df.columns
            else (orders_df, "order_id")
        )
        record_json = F.to_json(F.struct(*df.columns), _JSON_OPTIONS)
        return lookup_join(df, person_lookup_df, join_key, "inner").select(
            "person", record_json.alias(table)
        )

    by_person = union_all(map(get_json_records, COUNT_COLUMN_BY_TABLE)).groupBy(
        "person"
    )
    records_df = by_person.agg(
        *(F.collect_set(name).alias(name) for name in COUNT_COLUMN_BY_TABLE)
    )
    json_sections = (
        F.concat(
            F.lit(f'"{name}":['), F.array_join(F.sort_array(name), ","), F.lit("]")
        )
        for name in COUNT_COLUMN_BY_TABLE
    )
    documents_df = records_df.select(
        F.col("person").alias("email"),
        *(
            F.size(name).cast("bigint").alias(count_column)
            for name, count_column in COUNT_COLUMN_BY_TABLE.items()
        ),
        F.concat(F.lit("{"), F.concat_ws(",", *json_sections), F.lit("}")).alias(
            "document"
        ),
    )
    documents_df = warehouse.publish(
        Layer.RESTRICTED, "customer_data_export", documents_df
    )
    unmatched_df = lookup_join(
        requests_df,
        documents_df.select(F.col("email").alias("person")),
        "person",
        "anti",
    )
    warehouse.publish(
        Layer.AUDIT, "unmatched_data_requests", unmatched_df.select("request_id")
    )
    return documents_df
