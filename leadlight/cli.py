"""Command-line interface: ``python -m leadlight <command> ...``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from leadlight.functions.draws import DEFAULT_SEED
from leadlight.operators.campaign import RANK_COL, Targeting
from leadlight.operators.features import DEFAULT_AS_OF
from leadlight.operators.spec_tables import TableSpec
from leadlight.plans import (
    audits,
    benchmarks,
    campaign,
    generation,
    propensity,
    risk_models,
    scoring,
)
from leadlight.session import get_session
from leadlight.sources.sinks import write_parquet
from leadlight.streaming import bank, fraud, standings

_FOLDER_TO_FOLDER_JOBS = {
    "audit": audits.bank_data_audit,
    "baseline": propensity.propensity_baseline,
    "baseline-ranking": propensity.baseline_campaign_ranking,
    "model-report": risk_models.model_report,
    "benchmark-recommendation": benchmarks.benchmark_recommendation,
    "benchmark-fraud": benchmarks.benchmark_fraud,
    "benchmark-cashflow": benchmarks.benchmark_cashflow,
    "benchmark-loan-default": benchmarks.benchmark_loan_default,
}
_STREAMS = {
    "stream-customers": bank.stream_clean_customers,
    "stream-products": bank.stream_product_stats,
    "stream-campaign-top": bank.stream_campaign_top,
    "stream-fraud-scores": fraud.stream_fraud_scoring,
    "stream-null-checks": fraud.stream_null_checks,
    "stream-leaderboard": standings.stream_leaderboard,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    try:
        job(SparkSession.getActiveSession() or get_session(), **options).show(
            num_rows, truncate=40
        )
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"error: {exc}") from exc


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadlight", description="Customer propensity analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., DataFrame], *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    rank_parser = add_command("rank", _rank, "input_dir", "output_dir")
    report_parser = add_command(
        "campaign-report", _campaign_report, "input_dir", "output_dir"
    )
    rebuild_parser = add_command(
        "report-again", _report_again, "ranking_dir", "output_dir"
    )
    for subparser in (rank_parser, report_parser):
        subparser.add_argument(
            "--as-of",
            type=dt.date.fromisoformat,
            default=DEFAULT_AS_OF,
            help="default: %(default)s",
        )
    for subparser in (report_parser, rebuild_parser):
        subparser.add_argument(
            "--min-score",
            type=float,
            default=Targeting.min_score,
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--states", nargs="*", default=Targeting.states, help="default: all"
        )
        subparser.add_argument("--high-value-only", action="store_true")
        subparser.add_argument(
            "--size", type=int, default=Targeting.size, help="default: %(default)s"
        )

    answer_keys_parser = add_command(
        "check-answer-keys", audits.answer_key_check, "input_dir", "output_dir"
    )
    answer_keys_parser.add_argument(
        "--submissions-dir", help="default: the input folder"
    )
    answer_keys_parser.add_argument(
        "--outcomes-dir",
        help="the folder of the answer keys; default: the input folder",
    )

    leaderboard_parser = add_command(
        "leaderboard", scoring.leaderboard, "submissions_dir", "output_dir"
    )
    leaderboard_parser.add_argument(
        "--outcomes-dir",
        help="the folder of the answer keys; default: the submissions folder",
    )

    generate_bank_parser = add_command(
        "generate-bank", generation.generate_bank, "output_dir"
    )
    generate_bank_parser.add_argument(
        "--customers", type=int, default=250_000, help="default: %(default)s"
    )
    generate_bank_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="default: %(default)s"
    )

    run_parser = add_command("run", _run, "name", "input_dir", "output_dir")
    run_parser.epilog = "name is a module of leadlight.plans and a job in it, such as features.customer_master."

    add_command("generate-table", _generate_table, "spec_file")
    for name, job in _FOLDER_TO_FOLDER_JOBS.items():
        add_command(name, job, "input_dir", "output_dir")
    for name, job in _STREAMS.items():
        add_command(name, job, "input_dir", "state_dir")
    return parser


def _rank(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: dt.date
) -> DataFrame:
    """Rank the scored customers, and write the submission and the ranking with all features."""
    return campaign.write_ranking(spark, input_dir, output_dir, as_of).orderBy(RANK_COL)


def _run(spark: SparkSession, name: str, input_dir: str, output_dir: str) -> DataFrame:
    """Run any batch job with its default settings and write its result as Parquet."""
    try:
        job = pkgutil.resolve_name(f"leadlight.plans.{name}")
        parameters = inspect.signature(job).parameters
    except (AttributeError, TypeError) as exc:
        raise ValueError(f"there is no job {name}") from exc
    output_kwargs = {"output_dir": output_dir} if "output_dir" in parameters else {}
    return write_parquet(
        job(spark, input_dir, **output_kwargs), output_dir, job.__name__
    )


def _campaign_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: dt.date,
    **targeting: object,
) -> DataFrame:
    """Write the ranking, the targeting list and all summary tables."""
    return campaign.campaign_report(
        spark, input_dir, output_dir, Targeting(**targeting), as_of
    )


def _report_again(
    spark: SparkSession, ranking_dir: str, output_dir: str, **targeting: object
) -> DataFrame:
    """Rebuild the targeting list and summary tables from a saved ranking."""
    return campaign.report_on_ranking(
        spark, ranking_dir, output_dir, Targeting(**targeting)
    )


def _generate_table(spark: SparkSession, spec_file: str) -> DataFrame:
    """Generate a labelled table from a JSON object with the fields of ``TableSpec``."""
    return generation.generate_table(
        spark, TableSpec(**json.loads(Path(spec_file).read_text(encoding="utf-8")))
    )
