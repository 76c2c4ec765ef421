"""Command-line interface with one subcommand per batch or streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import StagedSettings, TreeSettings
from shelfcast.operators.mean_models import with_mean_forecast
from shelfcast.plans import (
    audits,
    boosted,
    evaluation,
    experiments,
    exploration,
    features,
    forecast_jobs,
    forecasts,
    ingest,
    prepared,
    refresh,
    selection,
    weights,
)
from shelfcast.session import build_session
from shelfcast.sources.dataset import Dataset
from shelfcast.sources.location import Location
from shelfcast.streaming.csv_ingest import CsvIngestJob
from shelfcast.streaming.daily_totals import DailyTotalsJob
from shelfcast.streaming.forecast_error import ForecastErrorJob
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.landing import (
    DEFAULT_FILES_PER_BATCH,
    read_table_stream,
    read_upload_stream,
)
from shelfcast.streaming.report_delays import ReportDelaysJob
from shelfcast.streaming.series_state import SeriesStateJob
from shelfcast.streaming.serving import ForecastServingJob

_PLAN_MODULES = (
    forecast_jobs,
    ingest,
    prepared,
    exploration,
    audits,
    features,
    forecasts,
    evaluation,
    weights,
    boosted,
    selection,
    experiments,
    refresh,
)

# Command name -> (job class, source table).
_STREAM_JOBS = {
    "stream-csv-ingest": (CsvIngestJob, "inbound_files"),
    "stream-daily-totals": (DailyTotalsJob, "sales_updates"),
    "stream-report-delays": (ReportDelaysJob, "sales_updates"),
    "stream-series-state": (SeriesStateJob, "daily_sales"),
    "stream-forecast-serving": (ForecastServingJob, "forecast_requests"),
    "stream-forecast-error": (ForecastErrorJob, "sales_updates"),
}

# Loaders for the static DataFrames that streaming jobs need from the input directory at startup.
_STATIC_INPUTS: dict[type[StreamJob], Callable[[Dataset], DataFrame]] = {
    ForecastServingJob: lambda dataset: dataset.history,
    ForecastErrorJob: lambda dataset: with_mean_forecast(
        dataset.history, dataset.requests
    ),
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Job parameters exposed as CLI options: name -> (type converter, help text).
_OPTIONS = {
    "holdout_start": (date.fromisoformat, "first date of the holdout"),
    "training_start": (date.fromisoformat, "first date to train on"),
    "horizon_start": (date.fromisoformat, "first date to forecast"),
    "horizon_days": (int, "how many days to forecast"),
    "model_dir": (
        str,
        "folder of a saved tree model to use in place of the output folder's",
    ),
    "run_time": (instant, "use only what was reported before this time"),
    "prior_weight": (float, "how many observations the baseline counts as"),
    "l1_penalty": (float, "what is taken off the summed residuals of a leaf"),
    "l2_penalty": (
        float,
        "how many rows without residual each leaf is taken to have besides its own",
    ),
    "trees_per_stage": (int, "save after this many trees"),
    "max_stages": (int, "stop after adding this many stages; a later run continues"),
    "forecast_file": (
        str,
        "a published forecast to export in place of the submitted ones",
    ),
}
_STAGE_OPTIONS = ("l1_penalty", "l2_penalty", "trees_per_stage")


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the functions in ``plans`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name.replace("_", "-"): function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Call ``run(spark, args)`` on the result to execute the selected command."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasts on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in batch_jobs().items():
        _add_batch_options(_add_command(subparsers, name, job), job)
    for name, (job, table) in _STREAM_JOBS.items():
        _add_stream_options(
            _add_command(subparsers, name, inspect.getmodule(job)), job, table
        )
    return parser.parse_args(argv)


def tree_settings(args: argparse.Namespace) -> TreeSettings:
    """Build tree settings from the parsed arguments, using ``StagedSettings`` if any staging option is set."""
    arg_values = vars(args)
    tree_opts = {field.name: arg_values[field.name] for field in fields(TreeSettings)}
    stage_opts = {
        name: arg_values[name]
        for name in _STAGE_OPTIONS
        if "staged" in arg_values and arg_values[name] is not None
    }
    return (
        StagedSettings(**tree_opts, **stage_opts)
        if stage_opts or arg_values.get("staged")
        else TreeSettings(**tree_opts)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, then write its result as Parquet or show the first rows."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    result_df = args.run(build_session(), args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(30, truncate=40)


def _add_command(subparsers, name: str, doc_source: object) -> argparse.ArgumentParser:
    doc = inspect.getdoc(doc_source).replace("``", "")
    command = subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    command.add_argument(
        "--result", metavar="DIR", help="write the result to this new Parquet folder"
    )
    return command


def _add_batch_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    _add_dir_option(command, "--input", "data_dir", "folder of input tables")
    if "output_dir" in parameters:
        _add_dir_option(
            command, "--output", "output_dir", "folder for what the job stores"
        )
    for name, (converter, text) in _OPTIONS.items():
        if name in parameters:
            default = parameters[name].default
            command.add_argument(
                _to_cli_flag(name),
                type=converter,
                default=default,
                help=f"{text} (default: {default})",
            )
    if "single_files" in parameters:
        command.add_argument(
            "--single-files",
            action="store_true",
            help="also join each file's parts into one",
        )
    if "history" in parameters:
        command.add_argument(
            "--history",
            metavar="DIR",
            help="start the forecast from this input folder's history",
        )
    if "settings" in parameters:
        for field in fields(TreeSettings):
            text = f"tree setting (default: {field.default})"
            command.add_argument(
                _to_cli_flag(field.name),
                type=field.type,
                default=field.default,
                help=text,
            )
    if "settings" in parameters and "trees_per_stage" not in parameters:
        group = command.add_argument_group(
            "stages", "Any of these penalises the leaves and makes the fit resumable."
        )
        group.add_argument(
            "--staged", action="store_true", help="use the defaults of the following"
        )
        for name in _STAGE_OPTIONS:
            converter, text = _OPTIONS[name]
            group.add_argument(
                _to_cli_flag(name),
                type=converter,
                help=f"{text} (default: {getattr(StagedSettings, name)})",
            )

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        arg_values = vars(args)
        options = {name: arg_values[name] for name in parameters if name in arg_values}
        if options.get("history"):
            options["history"] = Dataset(spark, options["history"]).history
        if "settings" in parameters:
            options["settings"] = tree_settings(args)
        return job(spark, **options)

    command.set_defaults(run=run)


def _add_stream_options(
    command: argparse.ArgumentParser, job_class: type[StreamJob], table: str
) -> None:
    static_loader = _STATIC_INPUTS.get(job_class)
    _add_dir_option(
        command,
        "--landing",
        "landing_dir",
        f"folder in which the files of {table} arrive",
    )
    _add_dir_option(
        command,
        "--output",
        "output_dir",
        "this stream's own folder, for its tables and checkpoint",
    )
    if static_loader:
        _add_dir_option(command, "--input", "data_dir", "folder of input tables")
    command.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH, metavar="N"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files, e.g. '1 minute'",
    )

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        static_dfs = (
            [static_loader(Dataset(spark, args.data_dir))] if static_loader else []
        )
        job = job_class(Location(spark, args.output_dir), *static_dfs)
        if job_class is CsvIngestJob:
            stream_df = read_upload_stream(
                spark, args.landing_dir, args.files_per_batch
            )
        else:
            stream_df = read_table_stream(
                spark, args.landing_dir, table, args.files_per_batch
            )
        job.start(stream_df, args.every).awaitTermination()
        return job.result()

    command.set_defaults(run=run)


def _add_dir_option(
    command: argparse.ArgumentParser, flag: str, name: str, text: str
) -> None:
    command.add_argument(flag, dest=name, required=True, metavar="DIR", help=text)


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
