"""Jobs that maintain the rate history: initial load, daily refresh, backfill and upsert by currency pair.

The history is a CSV dataset in the files layer, sorted by date. Until a job has written it, the
``exchange_rates`` table in the data directory serves as the seed history.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.defaults import BACKFILL_FROM, BACKFILL_TO, RUN_DATE
from feira.functions.numbers import is_finite, zero_if_null
from feira.functions.times import split_date_range
from feira.operators.merging import (
    KEPT,
    UPDATED,
    deduplicate_keep_last,
    union_all,
    upsert,
)
from feira.rates.answers import (
    BRL_TO_USD,
    ERROR_OUTCOMES,
    OUTCOMES,
    QUOTE_ORDER,
    DateRange,
    Pair,
    filter_payloads_by_date,
    parse_responses,
    explode_quotes,
)
from feira.rates.planning import CHUNK_DAYS
from feira.sources.csv_files import read_csv, write_csv
from feira.sources.schemas import LINE_NO, SCHEMAS, get_file_columns
from feira.sources.tables import read_optional_table, read_table, ensure_min_partitions
from feira.storage.frames import to_ddl, create_local_df
from feira.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

HISTORY_FILE = "exchange_rates.csv"
RATE_COLUMNS = tuple(get_file_columns("exchange_rates"))

# Lookback window for the daily job, because the API revises recent rates.
REFETCH_DAYS = 7

# Deduplication order: keep the latest fetch among fetched quotes, and the last line among stored rows.
MERGE_ORDER = (*QUOTE_ORDER, LINE_NO)


class MissingRateError(ValueError):
    """Raised when an API response is missing the requested target currency."""


@dataclass(frozen=True)
class RateHistory:
    """Rate history for one currency pair. If ``strict``, a response missing the target currency fails the update."""

    warehouse: Warehouse
    file_name: str = HISTORY_FILE
    opening: DataFrame | None = None
    pair: Pair = BRL_TO_USD
    strict: bool = False

    def __post_init__(self) -> None:
        # Rows are keyed by date alone, so pairs sharing a file would overwrite each other.
        if self.pair != BRL_TO_USD and self.file_name == HISTORY_FILE:
            raise ValueError(
                f"{HISTORY_FILE} holds {BRL_TO_USD}; {self.pair} needs a file of its own."
            )

    def exists(self) -> bool:
        return self.opening is not None or self._path() is not None

    def read(self) -> DataFrame:
        """Return the stored rows with their ``line_no``, or an empty DataFrame if there is no history yet."""
        spark = self.warehouse.spark
        column_types = SCHEMAS["exchange_rates"]
        path = self._path()
        if path:
            return read_csv(spark, path, column_types)
        return (
            create_local_df(spark, [], to_ddl(column_types))
            if self.opening is None
            else self.opening
        )

    def write(self, df: DataFrame, *tie_breakers: str) -> int:
        """Overwrite the history and return its row count."""
        sorted_df = df.orderBy(F.asc_nulls_last("rate_date"), *tie_breakers)
        output_df = sorted_df.select(*RATE_COLUMNS).withColumnRenamed(
            "rate_date", "date"
        )
        version = self.warehouse.folder(Layer.FILES, self.file_name).replace(
            lambda path: write_csv(output_df, path)
        )
        return version.facts["row_count"]

    def fetch(
        self, payloads: DataFrame, date_range: DateRange | None
    ) -> tuple[DataFrame, int]:
        """Return the pair's quotes within the date range, and their count.

        Each body is parsed once and materialized in ``audit.rate_answers``, which also serves as the
        report of failed responses.
        """
        is_in_range = date_range.holds if date_range else F.isnotnull
        payloads = (
            filter_payloads_by_date(payloads, date_range) if date_range else payloads
        ).filter(self.pair.matches())
        audit_table = self.warehouse.table(Layer.AUDIT, "rate_answers")
        version = audit_table.replace(
            parse_responses(ensure_min_partitions(payloads)),
            fetched=zero_if_null(
                F.sum(F.array_size(F.filter("quotes.rate_date", is_in_range)))
            ),
            **{
                outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
            },
        )
        error_counts = {
            outcome: version.facts[outcome]
            for outcome in ERROR_OUTCOMES
            if version.facts[outcome]
        }
        if error_counts:
            log.error(
                "Answers of the rate service gave no rates: %s. See %s.",
                error_counts,
                audit_table.catalog_name,
            )
        if self.strict and "missing_target" in error_counts:
            raise MissingRateError(
                f"{error_counts['missing_target']} answers lack a rate in {self.pair.target}."
            )
        return (
            explode_quotes(audit_table.read(version)).filter(
                is_in_range(F.col("rate_date"))
            ),
            version.facts["fetched"],
        )

    def update(
        self, payloads: DataFrame, date_range: DateRange | None = None
    ) -> DataFrame:
        """Upsert the quotes within the date range and return the updated history.

        The upsert leaves one row per date. If there is no history yet, the quotes are stored without
        deduplication. If there are no quotes, the history is not written.
        """
        quotes, fetched_count = self.fetch(payloads, date_range)
        written_count = None
        if fetched_count and self.exists():
            written_count = self.write(
                upsert(self.read(), quotes, ["rate_date"], MERGE_ORDER)
            )
        elif fetched_count:
            written_count = self.write(quotes, *QUOTE_ORDER)
        counts = {"fetched_rows": fetched_count, "merged_rows": written_count}
        self.warehouse.record(
            "rate_history", file=self.file_name, days=date_range, **counts
        )
        return self.read()

    def _path(self) -> str | None:
        return self.warehouse.folder(Layer.FILES, self.file_name).current_path()


def get_refresh_window(
    run_date: date, start: date | None = None, end: date | None = None
) -> DateRange:
    """Return the range from ``start`` to ``end`` if both are set, else the lookback window ending on the run date."""
    return (
        DateRange(start, end)
        if start and end
        else DateRange(run_date - timedelta(REFETCH_DAYS), run_date)
    )


def refresh_raw_rates(
    history: RateHistory, payloads: DataFrame, date_range: DateRange
) -> DataFrame:
    """Update the history, then reload the raw table from it."""
    return history.warehouse.publish(
        Layer.RAW, "exchange_rates", history.update(payloads, date_range)
    )


def rates_first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    file_name: str = HISTORY_FILE,
    pair: Pair = BRL_TO_USD,
    strict: bool = False,
) -> DataFrame:
    """Create the history from all landed responses, with one row per response and date."""
    history = RateHistory(
        warehouse or Warehouse.trial(spark), file_name, pair=pair, strict=strict
    )
    return history.update(read_table(spark, data_dir, "rate_payloads")).select(
        *RATE_COLUMNS
    )


def rates_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = RUN_DATE,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the last week's rates, or those from ``start`` to ``end``, into the history and reload the raw table."""
    seed_rates = read_optional_table(spark, data_dir, "exchange_rates")
    history = RateHistory(
        warehouse or Warehouse.trial(spark), opening=seed_rates, strict=strict
    )
    payloads = read_table(spark, data_dir, "rate_payloads")
    return refresh_raw_rates(
        history, payloads, get_refresh_window(run_date, start, end)
    ).select(*RATE_COLUMNS)


def rates_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    start: date = BACKFILL_FROM,
    end: date = BACKFILL_TO,
    file_name: str = HISTORY_FILE,
    pair: Pair = BRL_TO_USD,
    strict: bool = False,
) -> DataFrame:
    """Backfill a date range of the history and report whether each date was inserted, replaced or kept.

    Chunks that returned no rows are recorded in the run log so they can be requested again.
    A non-default ``pair`` needs its own ``file_name`` and has no seed history.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    seed_rates = (
        read_optional_table(spark, data_dir, "exchange_rates")
        if pair == BRL_TO_USD
        else None
    )
    history = RateHistory(warehouse, file_name, seed_rates, pair, strict)
    quotes, fetched_count = history.fetch(
        read_table(spark, data_dir, "rate_payloads"), DateRange(start, end)
    )

    stored_rate = F.max_by("exchange_rate", LINE_NO)
    merged = upsert(
        history.read(), quotes, ["rate_date"], MERGE_ORDER, previous_rate=stored_rate
    )
    chunk_no = F.floor(F.datediff("rate_date", F.lit(start)) / CHUNK_DAYS)
    audit_table = warehouse.table(Layer.AUDIT, "rates_backfill")
    version = audit_table.replace(
        merged.select(*RATE_COLUMNS, "previous_rate", "action").replace(
            UPDATED, "replaced", "action"
        ),
        filled=F.collect_set(F.when(F.col("action") != KEPT, chunk_no)),
    )
    changes = audit_table.read(version)
    written_count = history.write(changes) if fetched_count else None

    chunks = enumerate(split_date_range(start, end, CHUNK_DAYS))
    empty_chunks = [
        f"{first} to {last}"
        for index, (first, last) in chunks
        if index not in version.facts["filled"]
    ]
    if empty_chunks:
        log.warning("No rates came for %s.", ", ".join(empty_chunks))
    warehouse.record(
        "rates_backfill",
        file=file_name,
        fetched_rows=fetched_count,
        merged_rows=written_count,
        empty_chunks=empty_chunks,
    )
    return changes


def rates_upsert_by_pair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert quotes into a history keyed by currency pair and date, with each key's quote count and min/max rate.

    All distinct quotes accumulate in ``raw.rate_quotes``. As a result, later runs preserve earlier responses,
    a late-arriving older response does not overwrite a newer one, and reruns are idempotent.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    keys = ["source_currency", "target_currency", "rate_date"]
    rate = F.col("exchange_rate")
    quotes = explode_quotes(
        parse_responses(
            ensure_min_partitions(read_table(spark, data_dir, "rate_payloads"))
        )
    )
    source_dfs = [quotes.withColumn(LINE_NO, F.lit(None).cast("bigint"))]
    if (
        seed_rates := read_optional_table(spark, data_dir, "exchange_rates")
    ) is not None:
        source_dfs.append(seed_rates.dropna(subset=keys).filter(is_finite(rate)))
    quotes_table = warehouse.table(Layer.RAW, "rate_quotes")
    all_quotes = (
        union_all([*source_dfs, quotes_table.read()]).distinct()
        if quotes_table.exists()
        else union_all(source_dfs)
    )

    # Seed rows have a null fetch time and nulls sort first, so any fetched quote takes precedence.
    revision_aggs = {
        "quote_count": F.count("*"),
        "lowest_rate": F.min(rate),
        "highest_rate": F.max(rate),
    }
    merged = deduplicate_keep_last(
        quotes_table.read(quotes_table.replace(all_quotes)),
        keys,
        MERGE_ORDER,
        **revision_aggs,
    )
    return warehouse.publish(
        Layer.MARTS,
        "exchange_rates_by_pair",
        merged.select(*keys, rate, *revision_aggs),
    )
