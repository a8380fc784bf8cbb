"""The command line: one sub-command per job, and one to run any ready-made query."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from churnledger.models.trees import BoostingConfig
from churnledger.operators.frames import build_model_inputs
from churnledger.operators.quality import load_checks
from churnledger.plans import full_run, late_data, loading, modelling, refresh, report
from churnledger.plans.gate import QualityGateFailedError
from churnledger.queries.catalog import queries_by_name
from churnledger.rules import SEED, date_range
from churnledger.session import build_session
from churnledger.sources.tables import IncompleteRewriteError
from churnledger.sources.usage_files import read_feed_export
from churnledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the quality gate fails or required data or models are missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("churnledger").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (
        QualityGateFailedError,
        IncompleteRewriteError,
        modelling.MissingSnapshotError,
        modelling.MissingModelsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_expand(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write synthetic daily usage for the customers of a CSV file."""
    loading.generate_usage_export(
        spark,
        options.customers,
        options.days,
        options.end_date,
        options.out,
        options.seed,
        multiline=options.multiline,
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load both raw tables, pass the quality gate and replace one date's snapshot."""
    extra_checks = (
        load_checks(spark.read.parquet(options.checks)).values()
        if options.checks
        else ()
    )
    sources = loading.SourcePaths(
        options.customers, options.usage, multiline=options.multiline
    )
    refresh.run_gated_refresh(
        Warehouse(spark, options.warehouse), sources, options.as_of, extra_checks
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pass the quality gate on the stored raw tables and replace the snapshots of a range of dates."""
    refresh.backfill(
        Warehouse(spark, options.warehouse), date_range(options.first, options.last)
    )


def _run_merge_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a usage feed into the raw usage and restate the snapshots that it affects."""
    late_data.apply_feed(
        Warehouse(spark, options.warehouse), read_feed_export(spark, options.feed)
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the HTML operations report of one stored snapshot."""
    warehouse = Warehouse(spark, options.warehouse)
    report.write_weekly_report(
        warehouse,
        options.as_of,
        _resolve_report_path(warehouse, options),
        _load_narrator(options),
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save the churn and late-payment models."""
    warehouse = Warehouse(spark, options.warehouse)
    training_result = modelling.train_from_warehouse(
        warehouse, options.train_date, _build_boosting_config(options)
    )
    modelling.save_models(warehouse, training_result.models)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one date's scores, using the saved models or a table of scorecards."""
    warehouse = Warehouse(spark, options.warehouse)
    inputs = build_model_inputs(
        modelling.read_snapshot(warehouse, options.as_of), warehouse.customers.read()
    )
    if options.scorecards:
        modelling.score_with_scorecards(
            warehouse, inputs, options.as_of, spark.read.parquet(options.scorecards)
        )
    elif models := modelling.load_models(warehouse):
        modelling.score_with_models(warehouse, inputs, options.as_of, models)
    else:
        raise modelling.MissingModelsError(
            f"{warehouse.models} holds no saved models; train first"
        )


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, gate, refresh, report and train, resuming a run that was stopped."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = loading.SourcePaths(
        options.customers, options.usage, multiline=options.multiline
    )
    report_path = _resolve_report_path(warehouse, options)
    config = full_run.FullRunConfig(
        sources,
        options.train_date,
        options.as_of,
        report_path,
        _build_boosting_config(options),
    )
    full_run.run_all(warehouse, config, _load_narrator(options))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = queries_by_name()[options.name]
    query_kwargs = {
        name: getattr(options, name)
        for name in ("as_of", "folder")
        if getattr(options, name)
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, options.data, **query_kwargs)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=60)


def _build_boosting_config(options: argparse.Namespace) -> BoostingConfig:
    return BoostingConfig(trees=options.trees, max_depth=options.max_depth)


def _resolve_report_path(warehouse: Warehouse, options: argparse.Namespace) -> str:
    return options.out or warehouse.report_path(options.as_of)


def _load_narrator(options: argparse.Namespace) -> report.Narrator:
    try:
        return (
            pkgutil.resolve_name(options.text_model)
            if options.text_model
            else options.responses
        )
    except Exception:
        log.exception("the text model cannot be loaded; the report goes out without it")
        return options.responses


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    default_today_kwargs = {
        **date_kwargs,
        "default": date.today(),
        "help": "default: today",
    }
    shared_options = {
        "warehouse": {"required": True, "help": "the warehouse folder"},
        "customers": {
            "required": True,
            "help": "the customer CSV file, folder or glob",
        },
        "multiline": {
            "action": "store_true",
            "help": "quoted customer fields may hold line breaks",
        },
        "usage": {"required": True, "help": "the usage export in Parquet"},
        "as-of": default_today_kwargs,
        "train-date": {**date_kwargs, "required": True},
        "trees": {
            "type": int,
            "default": BoostingConfig.trees,
            "help": "per model; default: %(default)s",
        },
        "max-depth": {
            "type": int,
            "default": BoostingConfig.max_depth,
            "help": "of each tree; default: %(default)s",
        },
        "out": {"help": "the HTML file; default: in the warehouse's reports folder"},
        "responses": {"help": "a Parquet table of stored text-model replies"},
        "text-model": {
            "metavar": "MODULE:FUNCTION",
            "help": "a function that asks a text model",
        },
    }
    parser = argparse.ArgumentParser(prog="churnledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    expand_parser = add_command("expand", _run_expand, "customers", "multiline")
    expand_parser.add_argument(
        "--out",
        required=True,
        help="the folder in which to replace usage_events.parquet",
    )
    expand_parser.add_argument("--days", type=int, default=90)
    expand_parser.add_argument("--end-date", **default_today_kwargs)
    expand_parser.add_argument("--seed", type=int, default=SEED)

    refresh_parser = add_command(
        "refresh", _run_refresh, "warehouse", "customers", "multiline", "usage", "as-of"
    )
    refresh_parser.add_argument(
        "--checks", help="a Parquet table of further checks over the two raw tables"
    )

    backfill_parser = add_command("backfill", _run_backfill, "warehouse")
    backfill_parser.add_argument("--first", required=True, **date_kwargs)
    backfill_parser.add_argument("--last", required=True, **date_kwargs)

    add_command("merge-feed", _run_merge_feed, "warehouse").add_argument(
        "--feed", required=True, help="the feed in Parquet"
    )
    add_command(
        "report", _run_report, "warehouse", "as-of", "out", "responses", "text-model"
    )
    add_command("train", _run_train, "warehouse", "train-date", "trees", "max-depth")
    add_command("score", _score, "warehouse", "as-of").add_argument(
        "--scorecards", help="a Parquet table of scorecard terms"
    )
    add_command("run-all", _run_all, *shared_options)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(queries_by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    query_parser.add_argument("--as-of", **date_kwargs)
    query_parser.add_argument(
        "--folder",
        help="where a streaming query keeps its checkpoint and tables between runs",
    )
    query_parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; default: show its first rows",
    )
    return parser
