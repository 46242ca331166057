"""Command-line interface for the end-to-end jobs: ``python -m demandcast <job> ...``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from demandcast.cluster import build_session
from demandcast.errors import JobError
from demandcast.plans import forecast, ingest, report, train
from demandcast.settings import GAP_POLICIES, MONTH, SeriesSpec, TrainingSettings
from demandcast.sources.publishing import get_published_path


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of XLSX files into a table of sales."""
    ingest.ingest_workbooks(spark, args.workbooks, args.output)


def _training_options(args: Namespace) -> tuple:
    spec_options = {
        name: getattr(args, name) for name in ("gap_policy", "time_col", "item_col")
    }
    spec = SeriesSpec(args.history, args.horizon, **spec_options)
    settings = TrainingSettings(epochs=args.epochs, rate=args.rate, seed=args.seed)
    return spec, args.form, settings, args.menu_effects


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train one quantile model over all menus and save it."""
    train.train_from_sales(spark, args.sales, args.output, *_training_options(args))


def _train_from_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model straight from a folder of XLSX files."""
    train.train_from_workbooks(
        spark, args.workbooks, args.output, *_training_options(args)
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Score every window of sales with a saved model and write all reports."""
    options = {"chart_past": args.chart_past, "outer_band": args.outer_band}
    forecast.forecast_and_report(spark, args.sales, args.model, args.output, **options)


def _report_from_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Write all reports, and band charts over past and future, from a folder of XLSX files."""
    forecast.report_from_workbooks(
        spark, args.workbooks, args.model, args.output, outer_band=args.outer_band
    )


def _forecast_from_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Forecast the coming days straight from a folder of XLSX files."""
    forecast.forecast_from_workbooks(spark, args.workbooks, args.model, args.output)


def _chart(spark: SparkSession, args: Namespace) -> None:
    """Turn week, month and year forecast CSVs into trend lines."""
    report.chart_trends(
        spark, args.reports, args.output, names=report.DETAIL_FILE_PATTERN
    )


_INPUT_HELP = {
    "workbooks": "folder of XLSX files with the headers timestamp and menu",
    "sales": "Parquet table with the columns sold_at and menu",
    "model": "output folder of a training run, or a Parquet table of linear weights",
    "reports": "folder below which the next_*_only.csv files lie",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "demandcast", description="Demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, handler, *inputs: str) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for input_name in inputs:
            job.add_argument(input_name, help=_INPUT_HELP[input_name])
        job.add_argument(
            "output", help="folder to publish in; a rerun replaces what it shows"
        )
        job.set_defaults(run=handler)
        return job

    add_job("ingest", _ingest, "workbooks")
    train_jobs = add_job("train", _train, "sales"), add_job(
        "train-workbooks", _train_from_workbooks, "workbooks"
    )
    for job in train_jobs:
        job.add_argument("--form", choices=train.FORMS, default="root_linear")
        job.add_argument(
            "--menu-effects", action="store_true", help="learn each menu's own bias"
        )
        job.add_argument(
            "--history", type=int, default=MONTH.history, help="days a window sees"
        )
        job.add_argument(
            "--horizon", type=int, default=MONTH.horizon, help="days it forecasts"
        )
        job.add_argument("--gap-policy", choices=GAP_POLICIES, default=MONTH.gap_policy)
        job.add_argument(
            "--time-col", help="name of the time column, if not the usual one"
        )
        job.add_argument(
            "--item-col", help="name of the menu column, if not the usual one"
        )
        job.add_argument("--epochs", type=int, default=train.DEFAULTS.epochs)
        job.add_argument("--rate", type=float, default=train.DEFAULTS.rate)
        job.add_argument("--seed", type=int, default=train.DEFAULTS.seed)
    forecast_job = add_job("forecast", _forecast, "sales", "model")
    forecast_job.add_argument(
        "--chart-past", action="store_true", help="chart past bands as well"
    )
    for job in (
        forecast_job,
        add_job("report-workbooks", _report_from_workbooks, "workbooks", "model"),
    ):
        job.add_argument(
            "--outer-band",
            action="store_true",
            help="write the outermost levels as p10 and p90",
        )
    add_job("forecast-workbooks", _forecast_from_workbooks, "workbooks", "model")
    add_job("chart", _chart, "reports")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its published output path."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(spark, args)
    except JobError as error:
        raise SystemExit(f"demandcast: {error}") from error
    print(get_published_path(spark, args.output))
