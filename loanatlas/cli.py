"""The command line: run the ready-made queries, ask for metrics, and look after a namespace."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanatlas.jobs import views
from loanatlas.jobs.deliveries import append_delivery
from loanatlas.jobs.install import uninstall
from loanatlas.jobs.retuning import retune
from loanatlas.jobs.rules import load_rules
from loanatlas.operators.metrics import DIMENSIONS, MEASURES, query_metrics
from loanatlas.operators.signals import FraudRules
from loanatlas.plans.catalog import all_plans
from loanatlas.plans.metrics import metric_base
from loanatlas.session import build_session
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.tables import LendingTables, Source, open_tables

_TARGET_OPTIONS = ("namespace", "folder")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it to a new directory."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")
        return
    if arguments.command == "run":
        plan_params = inspect.signature(all_plans()[arguments.query]).parameters
        for option in _get_target_options(arguments).keys() - plan_params.keys():
            parser.error(f"{arguments.query} takes no --{option}")
        for option in ("installed", "between"):
            if getattr(arguments, option) and plan_params["source"].annotation is str:
                parser.error(
                    f"{arguments.query} follows a folder, so it takes no --{option}"
                )
    spark = build_session(arguments.master, dict(arguments.conf))
    result = arguments.compute(spark, arguments)
    if arguments.output:
        result.write.option("header", True).save(arguments.output, arguments.format)
    else:
        result.show(arguments.rows, truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return all_plans()[arguments.query](
        spark, _resolve_source(spark, arguments), **_get_target_options(arguments)
    )


def _metrics(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    base_df = metric_base(spark, _resolve_source(spark, arguments))
    return query_metrics(base_df, arguments.by, arguments.measures, arguments.where)


def _uninstall(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return uninstall(Namespace(spark, arguments.namespace))


def _append(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    delivery = LendingTables.in_folder(spark, arguments.delivery)
    return _build_refresh_summary(
        spark, append_delivery(Namespace(spark, arguments.namespace), delivery)
    )


def _retune(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    namespace = Namespace(spark, arguments.namespace)
    thresholds = {
        field.name: getattr(arguments, field.name) for field in fields(FraudRules)
    }
    overrides = {name: value for name, value in thresholds.items() if value is not None}
    return _build_refresh_summary(
        spark, retune(namespace, replace(load_rules(namespace), **overrides))
    )


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    namespace = Namespace(spark, arguments.namespace)
    views.publish_query(namespace, arguments.view, arguments.sql, arguments.description)
    return namespace.read(arguments.view)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _build_refresh_summary(
        spark, views.refresh_views(Namespace(spark, arguments.namespace))
    )


def _lineage(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return views.view_lineage(Namespace(spark, arguments.namespace))


def _build_refresh_summary(
    spark: SparkSession, actions_by_view: dict[str, str]
) -> DataFrame:
    return spark.createDataFrame(
        sorted(actions_by_view.items()), "view_name string, work string"
    )


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    source = arguments.source
    if arguments.installed:
        source = LendingTables.in_namespace(Namespace(spark, source))
    return (
        open_tables(spark, source).between(*arguments.between)
        if arguments.between
        else source
    )


def _get_target_options(arguments: argparse.Namespace) -> dict[str, str]:
    return {
        name: value for name in _TARGET_OPTIONS if (value := getattr(arguments, name))
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="folder of the input tables")
    parser.add_argument(
        "--installed", action="store_true", help="the source is a namespace"
    )
    parser.add_argument(
        "--between",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="read only the facts of these days, both included",
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    shared.add_argument(
        "--conf", action="append", type=_parse_setting, default=[], metavar="KEY=VALUE"
    )
    shared.add_argument("--output", help="write the whole result to this new folder")
    shared.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    shared.add_argument(
        "--rows", type=int, default=30, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="loanatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    run = subparsers.add_parser("run", parents=[shared], help="run a query or job")
    run.add_argument("query", choices=sorted(all_plans()), metavar="QUERY")
    _add_source_arguments(run)
    run.add_argument("--namespace", help="where a job stores its tables and views")
    run.add_argument("--folder", help="where a stream keeps its table and progress")
    run.set_defaults(compute=_run)

    metrics = subparsers.add_parser(
        "metrics", parents=[shared], help="measures by dimensions"
    )
    _add_source_arguments(metrics)
    metrics.add_argument("--by", nargs="+", choices=DIMENSIONS, default=[])
    metrics.add_argument(
        "--measures", nargs="+", choices=list(MEASURES), default=list(MEASURES)
    )
    metrics.add_argument("--where", help="SQL condition on the rows of the metric base")
    metrics.set_defaults(compute=_metrics)

    def add_namespace_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[shared], help=help_text)
        subparser.add_argument("namespace")
        subparser.set_defaults(compute=handler)
        return subparser

    append = add_namespace_command(
        "append", _append, "add new applications, loans and instalments"
    )
    append.add_argument("delivery", help="folder of the three fact tables")
    retune_parser = add_namespace_command(
        "retune", _retune, "change some fraud thresholds and keep the others"
    )
    for field in fields(FraudRules):
        retune_parser.add_argument(f"--{field.name.replace('_', '-')}", type=field.type)
    publish = add_namespace_command(
        "publish", _publish, "store a query of your own as a view that stays current"
    )
    publish.add_argument("view")
    publish.add_argument(
        "sql", help="a query that names its tables and views in braces"
    )
    publish.add_argument("--description", default="")
    add_namespace_command(
        "refresh", _refresh, "bring stale views up to date, as after a stop"
    )
    add_namespace_command(
        "lineage",
        _lineage,
        "show what each view was built from, and whether it is stale",
    )
    add_namespace_command("uninstall", _uninstall, "drop a whole namespace")
    return parser
