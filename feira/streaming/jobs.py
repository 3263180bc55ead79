"""Incremental streaming jobs. Each processes the data that arrived since its last run and returns the updated table."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.times import as_instant, day_of, parsed_time
from feira.models.entities import LOW_SCORE, PURCHASED_AT, purchase_date, valid_score
from feira.models.lineage import MODELS
from feira.operators.joins import lookup_join
from feira.operators.merging import deduplicate_keep_last, union_all
from feira.quality.quarantine import PASSED, validate_payments
from feira.rates.answers import BRL_TO_USD, OUTCOME_OK, parse_responses, explode_quotes
from feira.rates.history import MERGE_ORDER, RATE_COLUMNS
from feira.session import run_concurrently
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import get_column_types, materialize
from feira.storage.warehouse import Layer, Warehouse
from feira.streaming.feeds import (
    BATCH_ID,
    LandingZone,
    append_batch,
    cached,
    deduplicate_stream,
    result,
    run_stream,
)

# Maximum time between a purchase and a low-score review for the review to raise an alert.
ALERT_PERIOD = timedelta(days=30)

# Time range covered by each partition of the order and review event log.
LOG_INTERVAL = timedelta(days=16)

ALERT_COLUMNS = {
    "line_no": "bigint",
    "order_id": "string",
    "customer_id": "string",
    "review_score": "bigint",
    "purchased_at": "timestamp",
    "answered_at": "timestamp",
}


def upsert_arriving_rates(
    warehouse: Warehouse, arrivals: LandingZone, opening: DataFrame
) -> DataFrame:
    """Upsert the latest rate for each date, using ``opening`` as the initial history.

    Each rate is stored with its fetch metadata, so a late-arriving older response never overwrites
    a newer one. Responses that yield no rates are appended to ``audit.failed_rate_answers``.
    """
    history = warehouse.table(Layer.MARTS, "live_exchange_rates")
    failures = warehouse.table(Layer.AUDIT, "failed_rate_answers")
    responses = parse_responses(
        arrivals.stream(warehouse.spark, "rate_payloads").filter(BRL_TO_USD.matches())
    )
    # Initial rows have null fetch metadata. Nulls sort first, so any fetched quote takes precedence.
    opening = opening.withColumns(
        {
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "payload_id": F.lit(None).cast("bigint"),
        }
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            candidates = union_all(
                [history.read() if history.exists() else opening, explode_quotes(batch)]
            )
            writes = [
                partial(
                    history.replace,
                    deduplicate_keep_last(candidates, ["rate_date"], MERGE_ORDER),
                ),
                partial(
                    append_batch,
                    failures,
                    batch.filter(F.col("outcome") != OUTCOME_OK).drop("quotes"),
                    batch_id,
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    run_stream(warehouse, "rates", responses, upsert_batch)
    if not history.exists():
        history.replace(deduplicate_keep_last(opening, ["rate_date"], MERGE_ORDER))
    return history.read().select(*RATE_COLUMNS, "payload_id")


def protect_arriving_customers(
    warehouse: Warehouse, arrivals: LandingZone
) -> DataFrame:
    """Write one customer stream to both the anonymized and the restricted CRM table; return the anonymized table."""
    anonymized_model = MODELS["dim_customers_anonymized"]
    crm_model = MODELS["dim_customers_crm"]
    anonymized_table = warehouse.table(
        anonymized_model.layer, "live_customers_anonymized"
    )
    crm_table = warehouse.table(crm_model.layer, "live_customers_crm")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        writes = [
            partial(
                append_batch, anonymized_table, anonymized_model.derive(batch), batch_id
            ),
            partial(append_batch, crm_table, crm_model.derive(batch), batch_id),
        ]
        run_concurrently(warehouse.spark, writes)

    run_stream(
        warehouse,
        "customers",
        arrivals.stream(warehouse.spark, "customer_pii"),
        write_batch,
    )
    return result(anonymized_table, anonymized_model.contract)


def count_arriving_orders(warehouse: Warehouse, arrivals: LandingZone) -> DataFrame:
    """Update running order counts by purchase date and status. Late or duplicated orders are counted exactly once."""
    table = warehouse.table(Layer.MARTS, "live_daily_order_counts")
    orders = arrivals.stream(warehouse.spark, "raw_orders").filter(
        F.isnotnull(PURCHASED_AT)
    )
    purchased_at = as_instant(PURCHASED_AT)
    new_orders = deduplicate_stream(
        orders.select("order_id", "order_status", PURCHASED_AT)
    ).select(
        purchase_date(),
        "order_status",
        *alias_columns(
            order_count=F.lit(1).cast("bigint"),
            first_purchase_at=purchased_at,
            last_purchase_at=purchased_at,
        ),
    )
    aggregations = alias_columns(
        order_count=F.sum("order_count"),
        first_purchase_at=F.min("first_purchase_at"),
        last_purchase_at=F.max("last_purchase_at"),
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        version = table.versions.current()
        if version and version.facts[BATCH_ID] == batch_id:
            # Already committed before a restart. The batch must still be consumed for the streaming state to advance.
            batch.count()
            table.register(version)
        else:
            counts = batch.union(table.read(version)) if version else batch
            table.replace(
                counts.groupBy("purchase_date", "order_status").agg(*aggregations),
                **{BATCH_ID: F.lit(batch_id)},
            )

    run_stream(warehouse, "order_counts", new_orders, update_counts, "update")
    return result(table, get_column_types(new_orders))


def check_arriving_payments(
    warehouse: Warehouse, arrivals: LandingZone, raw_orders: DataFrame
) -> DataFrame:
    """Append valid new payments to the clean table and quarantine the rest with their verdict; return the union."""
    payments = arrivals.stream(warehouse.spark, "order_payments")
    clean_table = warehouse.table(Layer.MARTS, "live_payments")
    quarantine_table = warehouse.table(Layer.QUARANTINE, "live_payments")
    is_valid = F.col("verdict") == PASSED

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its size is known. A small batch is then broadcast, so orders are scanned without a shuffle.
        batch, _ = materialize(batch)
        paid_orders = lookup_join(
            raw_orders.select("order_id"),
            batch.select("order_id").distinct(),
            "order_id",
            "semi",
        )
        with cached(validate_payments(batch, paid_orders.distinct())) as validated:
            append_batch(
                clean_table, validated.filter(is_valid).drop("verdict"), batch_id
            )
            append_batch(quarantine_table, validated.filter(~is_valid), batch_id)

    run_stream(
        warehouse, "payments", deduplicate_stream(payments), route_batch, "update"
    )
    valid_payments = result(clean_table, get_column_types(payments)).withColumn(
        "verdict", F.lit(PASSED)
    )
    return valid_payments.union(
        result(quarantine_table, get_column_types(valid_payments))
    )


def alert_on_low_reviews(
    warehouse: Warehouse, arrivals: LandingZone, within: timedelta = ALERT_PERIOD
) -> DataFrame:
    """Raise an alert for each 1- or 2-star review submitted ``within`` the given period after the purchase.

    Either side may arrive first, and arbitrarily late. A stream-stream join would have to keep
    every order in state indefinitely and can't split a hot key. Instead, both streams are appended to a narrow
    event log partitioned by time. Each batch reads only the partitions in range of its rows and joins only on
    its own order IDs. An alert is emitted by the batch that completes the order-review pair.
    """
    log = f"{warehouse.location(Layer.STREAMS)}/review_log"
    table = warehouse.table(Layer.MARTS, "low_review_alerts")
    reviews = (
        arrivals.stream(warehouse.spark, "order_reviews")
        .filter(valid_score() <= LOW_SCORE)
        .select(
            "order_id",
            "line_no",
            "review_score",
            parsed_time("review_answer_timestamp").alias("happened"),
        )
    )
    orders = arrivals.stream(warehouse.spark, "raw_orders")
    events = (
        union_all(
            [
                reviews,
                orders.select(
                    "order_id", "customer_id", F.col(PURCHASED_AT).alias("happened")
                ),
            ]
        )
        .filter(F.isnotnull("happened"))
        .withColumn(
            "stretch", F.floor(F.unix_date(day_of("happened")) / LOG_INTERVAL.days)
        )
    )

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        # The date range bounds the number of collected partitions. A batch replayed after a restart only logs duplicates.
        batch, metrics = materialize(
            batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")),
            at=F.collect_set("stretch"),
        )
        batch.hint("rebalance", "stretch").write.partitionBy("stretch").parquet(
            log, mode="append"
        )
        nearby_events = read_log_near(batch, log, metrics["at"], within)
        related_events = lookup_join(
            nearby_events, batch.select("order_id").distinct(), "order_id", "semi"
        )
        append_batch(
            table,
            _build_batch_alerts(related_events.distinct(), batch_id, within),
            batch_id,
        )

    run_stream(warehouse, "review_alerts", events, emit_alerts)
    return result(table, ALERT_COLUMNS)


def read_log_near(
    batch: DataFrame, log: str, stretches: list[int], within: timedelta
) -> DataFrame:
    """Read the event log partitions ``within`` the given period of the batch's own partitions (``stretches``)."""
    spark = batch.sparkSession
    max_offset = math.ceil(within / LOG_INTERVAL)
    partitions = {
        partition + offset
        for partition in stretches
        for offset in range(-max_offset, max_offset + 1)
    }
    paths = list(
        filter(
            HadoopFileSystem(spark, log).exists,
            (f"{log}/stretch={partition}" for partition in sorted(partitions)),
        )
    )
    return (
        spark.read.schema(batch.schema).option("basePath", log).parquet(*paths)
        if paths
        else batch
    )


def _build_batch_alerts(
    events: DataFrame, batch_id: int, within: timedelta
) -> DataFrame:
    """Return alerts where the review or the order's first occurrence, whichever arrived later, is in this batch."""
    is_review = F.isnotnull("line_no")
    purchases = (
        events.filter(~is_review)
        .groupBy("order_id", "customer_id", F.col("happened").alias("purchased"))
        .agg(F.min(BATCH_ID).alias("order_batch"))
    )
    return (
        lookup_join(
            events.filter(is_review).drop("customer_id"), purchases, "order_id", "inner"
        )
        .filter(F.greatest(BATCH_ID, "order_batch") == batch_id)
        .filter((F.col("happened") - F.col("purchased")).between(timedelta(0), within))
        .withColumns(
            {
                "purchased_at": as_instant("purchased"),
                "answered_at": as_instant("happened"),
            }
        )
        .select(*ALERT_COLUMNS)
    )
