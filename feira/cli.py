"""Command-line interface: ``python -m feira <job> --data <folder> --warehouse <folder> [options]``.

Job options are generated from the job function's remaining parameters. The exit code is 1 if the job raised
an error, 2 if the arguments are invalid, and 3 if the job completed but a data quality check failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from feira.analytics import delivery, facts, sales
from feira.customers import addresses, behaviour, crm, identity
from feira.geo import points, sellers
from feira.learning import (
    categories,
    lateness,
    loyalty,
    recommendations,
    segments,
    sentiment,
)
from feira.plans import build, cataloguing, commands, marts, sampling, status_history
from feira.privacy import access, audits, generalisation, redaction, retention
from feira.quality import consistency, findings, monitoring, quarantine, reports
from feira.rates import answers, conversion, history, planning
from feira.session import build_session
from feira.storage.scratch import cleaning_up
from feira.storage.warehouse import Layer, Warehouse

type Job = Callable[..., DataFrame]

# Jobs that write their own tables.
WRITER_JOBS = (
    commands.daily_run,
    commands.load_exports,
    commands.load_records,
    commands.detect_csv_types,
    build.warehouse_build,
    cataloguing.reopen_warehouse,
    cataloguing.document_warehouse,
    status_history.order_status_history,
    sampling.ci_sample,
    commands.merge_review_batch,
    commands.merge_order_batch,
    commands.table_changes,
    commands.superseded_folders,
    marts.int_customer_security,
    marts.dim_customers_anonymized,
    marts.dim_customers_crm,
    marts.dim_order,
    marts.dim_order_items,
    marts.dim_order_payments,
    marts.dim_order_reviews,
    marts.dim_products,
    marts.dim_sellers,
    marts.dim_geolocation,
    marts.dim_product_category_translation,
    marts.dim_exchange_rates,
    history.rates_first_load,
    history.rates_daily_refresh,
    history.rates_backfill,
    history.rates_upsert_by_pair,
    reports.source_checks,
    reports.staging_checks,
    reports.declared_constraints_check,
    quarantine.order_items_quarantine,
    audits.anonymized_leak_audit,
    commands.keyed_pseudonyms,
    generalisation.customers_k_anonymous,
    redaction.reviews_redacted,
    retention.crm_contact_retention,
    access.customer_data_export,
    commands.erase_requested,
    addresses.customer_address_enrich,
    crm.crm_golden_record,
    crm.crm_winback_audience,
    behaviour.customer_profile,
    facts.order_fact,
    commands.stream_rates,
    commands.stream_customers,
    commands.stream_order_counts,
    commands.stream_payments,
    commands.stream_review_alerts,
    lateness.late_delivery_model,
    sentiment.low_review_model,
    loyalty.repeat_purchase_model,
    categories.product_category_model,
    recommendations.product_recommendations,
)

# Jobs that only return a DataFrame, keyed by target layer. The CLI publishes each result under the job's name.
REPORT_JOBS = {
    Layer.AUDIT: (
        findings.duplicate_key_values,
        findings.unaccepted_values,
        findings.orphan_key_values,
        findings.time_cast_failures,
        consistency.order_timeline_violations,
        consistency.payment_reconciliation,
        consistency.customer_file_reconciliation,
        monitoring.source_freshness,
        monitoring.daily_volume_anomalies,
        monitoring.approx_column_profile,
        answers.rates_payload_audit,
        planning.rates_request_plan,
        audits.anonymized_group_sizes,
        audits.review_contact_exposure,
        points.city_spelling_variants,
        sellers.seller_geo_match,
    ),
    Layer.MARTS: (
        points.geo_first_per_zip,
        points.zip_dimension,
        sellers.seller_city_repair,
        conversion.order_items_usd,
        facts.seller_scorecard,
        sales.category_monthly_revenue_usd,
        sales.revenue_rollup,
        sales.top_products_per_category,
        sales.products_bought_together,
        sales.payment_mix,
        delivery.delivery_performance,
        delivery.approx_delivery_quantiles,
        delivery.review_score_by_delay,
        delivery.open_order_backlog,
        delivery.freight_by_distance,
        behaviour.customer_rfm_segments,
        behaviour.cohort_retention,
        behaviour.approx_active_buyers,
        segments.customer_clusters,
    ),
    Layer.RESTRICTED: (
        identity.customer_identity_clusters,
        identity.customer_fuzzy_match,
    ),
}

JOBS: dict[str, tuple[Job, Layer | None]] = {
    job.__name__: (job, None) for job in WRITER_JOBS
} | {job.__name__: (job, layer) for layer, jobs in REPORT_JOBS.items() for job in jobs}

# Jobs that report failures to the scheduler, mapped to the SQL predicate that selects their failing result rows.
FAILURE_CONDITIONS = {
    commands.daily_run: "NOT published",
    build.warehouse_build: "status != 'built'",
    reports.source_checks: "NOT passed",
    reports.staging_checks: "NOT passed",
    reports.declared_constraints_check: "NOT passed",
}
EXIT_CHECKS_FAILED = 3

# Parsers for option types whose constructors don't accept a string.
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
    answers.Pair: answers.Pair.parse,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feira", description="Run one job of the marketplace data platform."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, _) in JOBS.items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="the folder that holds the layers"
        )
        job_parser.add_argument(
            "--prefix", default="shop", help="the start of the layers' schema names"
        )
        job_parser.add_argument(
            "--restricted-root", help="another folder for the restricted layer"
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(job_parser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feira").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    job, layer = JOBS[args.job]
    spark = build_session(f"feira {args.job}")
    warehouse = Warehouse(spark, args.warehouse, args.prefix, args.restricted_root)

    job_args = vars(args) | {"spark": spark, "warehouse": warehouse}
    job_args["data_dir"] = job_args.get("data_dir") or warehouse.location(Layer.RAW)
    with cleaning_up(spark):
        result = job(
            **{name: job_args[name] for name in inspect.signature(job).parameters}
        )
        if layer:
            result = warehouse.publish(layer, args.job, result)
        if args.show:
            result.show(args.show, truncate=False)
        return (
            EXIT_CHECKS_FAILED
            if job in FAILURE_CONDITIONS
            and not result.filter(FAILURE_CONDITIONS[job]).isEmpty()
            else 0
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name in ("spark", "warehouse"):
        return
    if parameter.name == "data_dir":
        parser.add_argument(
            "--data",
            dest="data_dir",
            help="the input folder (default: the warehouse's raw layer)",
        )
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = next(
        (
            type_arg
            for type_arg in get_args(parameter.annotation)
            if type_arg is not NoneType
        ),
        parameter.annotation,
    )
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    default = _get_option_default(parameter)
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=_PARSERS.get(option_type, option_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        metavar="HOURS" if option_type is timedelta else None,
        required=is_required,
        default=default,
        help=None if is_required else "default: %(default)s",
    )


def _get_option_default(parameter: inspect.Parameter) -> object:
    """Return the CLI default for a job parameter.

    Scheduled runs must not fall back to a hard-coded date, so ``run_date``, ``as_of`` and ``checked_at``
    default to the current UTC date or time. Any other parameter with a date default becomes required.
    """
    now = datetime.now(UTC).replace(tzinfo=None)
    fallback = (
        inspect.Parameter.empty
        if isinstance(parameter.default, date)
        else parameter.default
    )
    return {"run_date": now.date(), "as_of": now.date(), "checked_at": now}.get(
        parameter.name, fallback
    )
