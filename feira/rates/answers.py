"""Parse the rate API's JSON responses and classify those that yield no rates.

Each response is accepted or rejected as a whole, because one invalid entry makes the others unreliable.
"""

import uuid
from datetime import date, timedelta
from http import HTTPStatus
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.columns import first_match, alias_columns
from feira.functions.times import parse_date
from feira.sources.tables import read_table, ensure_min_partitions


class Pair(NamedTuple):
    source: str
    target: str

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a currency pair such as ``BRL/USD``."""
        return cls(*text.split("/"))

    def __str__(self) -> str:
        return f"{self.source}/{self.target}"

    def matches(self) -> Column:
        return (F.col("source_currency") == self.source) & (
            F.col("target_currency") == self.target
        )


class DateRange(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last)


BRL_TO_USD = Pair("BRL", "USD")

OUTCOME_OK = "ok"
# Outcomes that need attention. 'not_found' and 'no_rates' are normal on weekends and holidays.
ERROR_OUTCOMES = ("request_failed", "malformed", "missing_target")
OUTCOMES = (OUTCOME_OK, "not_found", "no_rates", *ERROR_OUTCOMES)

# Sort order for deduplication: the last quote for each date is kept.
QUOTE_ORDER = ("fetched_at", "payload_id")

_REQUEST_COLUMNS = (
    "payload_id",
    "fetched_at",
    "source_currency",
    "target_currency",
    "start_date",
    "end_date",
    "http_status",
)

# JSON parsers ignore trailing content. To detect it, each body is wrapped in an array ending with a random sentinel.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_payloads_by_date(payloads: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep payloads that requested or may contain a date in the range, so daily runs avoid parsing the whole log.

    A body can only contain a date if it includes that date's ``YYYY-MM`` prefix or an escape sequence.
    """
    months = {
        f"{date_range.first + timedelta(offset):%Y-%m}"
        for offset in range((date_range.last - date_range.first).days + 1)
    }
    overlaps_range = (F.col("start_date") <= date_range.last) & (
        F.col("end_date") >= date_range.first
    )
    return payloads.filter(
        overlaps_range | F.col("body").rlike("|".join([*sorted(months), r"\\"]))
    )


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its request columns, ``outcome`` and, if the outcome is 'ok', ``quotes``.

    The body is parsed as a variant, which unlike ``from_json`` accepts only strict JSON, distinguishes
    numbers from numeric strings, and allows extra keys of any type.
    """
    status = F.col("http_status")
    rates = F.col("rates")
    quotes = F.col("quotes")
    rate_entries = F.map_entries(rates.try_cast("map<string, map<string, variant>>"))
    has_no_rates = (
        rates.isNull() | F.is_variant_null(rates) | (F.array_size(quotes) == 0)
    )
    outcome_conditions = {
        "not_found": status == HTTPStatus.NOT_FOUND,
        "request_failed": ~status.eqNullSafe(HTTPStatus.OK),
        "no_rates": F.col("is_object") & has_no_rates,
        "malformed": quotes.isNull() | F.exists(quotes["rate_date"], F.isnull),
        "missing_target": F.exists(quotes["exchange_rate"], F.isnull),
    }
    wrapped_body = F.when(
        status == HTTPStatus.OK,
        F.concat(F.lit("["), "body", F.lit(f', {{"end": "{_END_SENTINEL}"}}]')),
    )
    is_complete = F.try_variant_get("wrapped", "$[1].end", "string") == _END_SENTINEL
    response = F.when(
        is_complete, F.try_variant_get("wrapped", "$[0]", "map<string, variant>")
    )
    # Variants reject duplicate keys. Only 'rates' is needed, so fall back to parsing just that key.
    unparsed_body = F.when(F.col("wrapped").isNull(), wrapped_body)
    fallback = F.col("second_try")
    fallback_rates = F.when(
        F.get(fallback, 1)["end"] == _END_SENTINEL, F.get(fallback, 0)["rates"]
    )
    return (
        payloads.withColumn("wrapped", F.try_parse_json(wrapped_body))
        .withColumn(
            "second_try",
            F.from_json(
                unparsed_body,
                "array<struct<rates: variant, end: string>>",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("answer", response)
        .withColumn("rates", F.coalesce(F.col("answer")["rates"], fallback_rates))
        .withColumn("is_object", F.isnotnull("answer") | F.isnotnull("rates"))
        .withColumn("quotes", F.transform(rate_entries, _parse_quote))
        .withColumn("outcome", first_match(outcome_conditions, otherwise=OUTCOME_OK))
        .select(
            *_REQUEST_COLUMNS,
            "outcome",
            F.when(F.col("outcome") == OUTCOME_OK, quotes).alias("quotes"),
        )
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per valid response and rate date, with the fetch metadata."""
    # Exploding a plain column would make Spark infer a filter on it and parse every body again.
    return responses.select(
        "source_currency",
        "target_currency",
        *QUOTE_ORDER,
        F.inline(F.coalesce("quotes", F.array())),
    )


def rates_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's outcome and the date coverage of valid responses, so no fetch is silently dropped."""
    rate_dates = F.col("quotes.rate_date")
    out_of_range_dates = F.filter(
        rate_dates, lambda day: ~day.between(F.col("start_date"), F.col("end_date"))
    )
    return parse_responses(
        ensure_min_partitions(read_table(spark, data_dir, "rate_payloads"))
    ).select(
        "payload_id",
        "outcome",
        *alias_columns(
            day_count=F.array_size(rate_dates).cast("bigint"),
            first_day=F.array_min(rate_dates),
            last_day=F.array_max(rate_dates),
            outside_days=F.array_size(out_of_range_dates).cast("bigint"),
        ),
    )


def _parse_quote(day: Column) -> Column:
    """Parse a ``rates`` entry into a date and a rate; each is null if missing or invalid."""
    rates_by_currency = day["value"]
    raw_rate = rates_by_currency[F.col("target_currency")]
    is_number = ~F.schema_of_variant(raw_rate).isin("STRING", "BOOLEAN")
    return F.struct(
        F.when(rates_by_currency.isNotNull(), parse_date(day["key"])).alias(
            "rate_date"
        ),
        F.when(is_number, raw_rate.try_cast("double")).alias("exchange_rate"),
    )
