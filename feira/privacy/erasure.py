"""Erase customer contact data and review comments in response to erasure requests.

Matched customer IDs are recorded in a ledger before anything is erased, so a rerun after an interruption or a reload
of the same exports can still identify those customers even though their email has been removed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.defaults import PLACEHOLDER_EMAILS
from feira.functions.columns import alias_columns
from feira.functions.text import normalize_personal_email
from feira.models.entities import COMMENT_COLUMNS, PURCHASED_AT
from feira.operators.joins import lookup_join
from feira.operators.merging import union_all
from feira.session import run_concurrently
from feira.storage.frames import materialize
from feira.storage.warehouse import CONTACT_COLUMNS, Layer, Table, Warehouse

ERASED_COLUMNS = CONTACT_COLUMNS | {
    "customer_street",
    "email_id",
    "phone_id",
    "city_state_zip",
    *COMMENT_COLUMNS,
}

ERASED_TABLES = {
    "customer_pii": Layer.RAW,
    "raw_customers": Layer.RAW,
    "order_reviews": Layer.RAW,
    "dim_customers_anonymized": Layer.MARTS,
    "dim_order_reviews": Layer.MARTS,
    "dim_customers_crm": Layer.RESTRICTED,
}


class ErasureError(RuntimeError):
    """Raised when data that should have been erased is still readable."""


def erase_customers(
    warehouse: Warehouse,
    requests: DataFrame,
    orders: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Erase PII from the existing ``ERASED_TABLES`` and return row and value counts per customer and table.

    A request matches every customer ID with the same email, except IDs with an order placed after the request.
    Unmatched requests are written to ``audit.unmatched_erasure_requests``. Superseded table versions are deleted
    only if this run wrote them, since no job deletes another run's output. Any remaining directories are listed in
    ``audit.erasure_leftovers``, and the job fails until a storage administrator removes them.
    """
    customers = _resolve_customers_to_erase(warehouse, requests, orders, placeholders)
    their_orders = lookup_join(orders, customers, "customer_id", "inner").select(
        "order_id", *customers.columns
    )
    their_orders, _ = materialize(their_orders.distinct())
    tables = [
        table
        for name, layer in ERASED_TABLES.items()
        if (table := warehouse.table(layer, name)).exists()
    ]
    table_reports = run_concurrently(
        warehouse.spark,
        (
            partial(_erase_from_table, table, customers, their_orders)
            for table in tables
        ),
    )
    report = warehouse.publish(
        Layer.AUDIT, "customer_erasure", union_all(table_reports)
    )

    stale_paths = [
        (table.name, path) for table in tables for path in table.remove_own_superseded()
    ]
    warehouse.report("erasure_leftovers", stale_paths, "table_name string, path string")
    if stale_paths:
        raise ErasureError(
            f"The tables are erased, but {len(stale_paths)} old folders remain. See erasure_leftovers."
        )
    return report


def _resolve_customers_to_erase(
    warehouse: Warehouse,
    requests: DataFrame,
    orders: DataFrame,
    placeholders: Sequence[str],
) -> DataFrame:
    """Update the ledger and return every ``customer_id`` ever matched, with its lowest matching ``request_id``."""
    person_key = normalize_personal_email("email", placeholders).alias("person")
    requests = requests.select("request_id", "requested_at", person_key)
    customer_emails = (
        warehouse.table(Layer.RAW, "customer_pii")
        .read()
        .select("customer_id", person_key)
    )
    last_purchases = orders.groupBy("customer_id").agg(
        F.max(PURCHASED_AT).alias("last_purchase")
    )
    matched = (
        lookup_join(
            lookup_join(customer_emails, requests, "person", "inner"),
            last_purchases,
            "customer_id",
        )
        .filter(~(F.col("last_purchase") > F.col("requested_at")).eqNullSafe(True))
        .select("customer_id", "request_id")
    )
    ledger = warehouse.table(Layer.RESTRICTED, "erasure_ledger")
    matched = ledger.read(
        ledger.replace(
            matched.union(ledger.read()).distinct() if ledger.exists() else matched
        )
    )
    unmatched = lookup_join(
        requests, matched.select("request_id").distinct(), "request_id", "anti"
    )
    warehouse.publish(
        Layer.AUDIT, "unmatched_erasure_requests", unmatched.select("request_id")
    )
    return materialize(
        matched.groupBy("customer_id").agg(F.min("request_id").alias("request_id"))
    )[0]


def _erase_from_table(
    table: Table, customers: DataFrame, their_orders: DataFrame
) -> DataFrame:
    """Null out the customers' PII in one table and re-read it to verify. Skip the rewrite if there is none."""
    columns = table.read().columns
    pii_columns = ERASED_COLUMNS.intersection(columns)
    targets, join_key = (
        (customers, "customer_id")
        if "customer_id" in columns
        else (their_orders, "order_id")
    )

    def count_pii_values() -> tuple[DataFrame, int | None]:
        grouped = lookup_join(table.read(), targets, join_key, "inner").groupBy(
            "customer_id",
            *alias_columns(table_name=F.lit(table.name), layer=F.lit(str(table.layer))),
            "request_id",
        )
        counts = grouped.agg(
            *alias_columns(
                row_count=F.count("*"), erased_values=sum(map(F.count, pii_columns))
            )
        )
        counts, metrics = materialize(counts, values=F.sum("erased_values"))
        return counts, metrics["values"]

    report, pii_count = count_pii_values()
    if pii_count:
        erase_exprs = {
            column: F.when(F.col("request_id").isNull(), F.col(column))
            for column in pii_columns
        }
        table.replace(
            lookup_join(table.read(), targets, join_key)
            .withColumns(erase_exprs)
            .select(*columns)
        )
        if count_pii_values()[1]:
            raise ErasureError(
                f"{table.catalog_name} still holds values of covered customers."
            )
    else:
        table.register()
    return report
