"""Command-line interface. Run with ``python -m starmatch <command> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from starmatch.functions.minhash import MinHash
from starmatch.functions.stars import OUT_OF_RANGE_RULES
from starmatch.jobs import commands
from starmatch.jobs.ingest import FileNames, load_folder
from starmatch.operators.boosting import TreeParams
from starmatch.operators.features import FILL_STRATEGIES
from starmatch.operators.hybrid import HybridParams
from starmatch.operators.item_cf import FIRST, MAX_NEIGHBORS, STRONGEST
from starmatch.operators.residual_cf import ResidualParams
from starmatch.operators.sets import MIN_SIMILARITY
from starmatch.queries.catalog import all_queries
from starmatch.session import build_session
from starmatch.sources.reports import Report
from starmatch.sources.store import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        spark = build_session(args.master)
        spark.sparkContext.setLogLevel(args.log_level)
        print(args.run(spark, args))


def _run_similar_businesses(spark: SparkSession, args: argparse.Namespace) -> str:
    report = Report(args.output, args.single_file)
    commands.similar_businesses(
        spark,
        args.ratings,
        report,
        threshold=args.threshold,
        minhash=_params_from_args(MinHash, args),
    )
    return report.current_folder(spark)


def _run_item_based(spark: SparkSession, args: argparse.Namespace) -> str:
    report = Report(args.output, args.single_file)
    commands.item_based(
        spark,
        args.ratings,
        args.requests,
        report,
        max_neighbors=args.max_neighbors,
        order=args.order,
    )
    return report.current_folder(spark)


def _run_model_based(spark: SparkSession, args: argparse.Namespace) -> str:
    report = Report(args.output, args.single_file)
    commands.model_based(
        spark,
        args.folder,
        args.requests,
        report,
        _file_names_from_args(args),
        **_model_options_from_args(args),
    )
    return report.current_folder(spark)


def _run_hybrid(spark: SparkSession, args: argparse.Namespace) -> str:
    report = Report(args.output, args.single_file)
    params = HybridParams(
        args.model_weight,
        residual=_params_from_args(ResidualParams, args),
        **_model_options_from_args(args),
    )
    commands.hybrid(
        spark,
        args.folder,
        args.requests,
        report,
        _file_names_from_args(args),
        params=params,
    )
    return report.current_folder(spark)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> str:
    load_folder(spark, args.folder, args.output, _file_names_from_args(args)).show()
    return args.output


def _run_query(spark: SparkSession, args: argparse.Namespace) -> str:
    query = all_queries()[args.name]
    is_stateful = "output" in inspect.signature(query).parameters
    result_table = StoredTable(spark, f"{args.output}/result")
    result_table.replace(
        query(spark, args.tables, f"{args.output}/stored")
        if is_stateful
        else query(spark, args.tables)
    )
    return result_table.folder.current()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starmatch", description="Each job prints the folder that holds its result."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not the one given to spark-submit"
    )
    parser.add_argument("--log-level", default="WARN", help="default: %(default)s")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    similar_parser = add_command(
        "similar-businesses",
        _run_similar_businesses,
        "find similar businesses",
        "ratings",
        "output",
    )
    similar_parser.add_argument(
        "--threshold", type=float, default=MIN_SIMILARITY, help="default: %(default)s"
    )
    _add_dataclass_options(similar_parser, MinHash)

    item_parser = add_command(
        "item-based",
        _run_item_based,
        "predict by item-based filtering",
        "ratings",
        "requests",
        "output",
    )
    item_parser.add_argument(
        "--max-neighbors", type=int, default=MAX_NEIGHBORS, help="default: %(default)s"
    )
    item_parser.add_argument(
        "--order",
        choices=[FIRST, STRONGEST],
        default=FIRST,
        help="which neighbors to keep",
    )

    model_parser = add_command(
        "model-based",
        _run_model_based,
        "predict with boosted trees",
        "folder",
        "requests",
        "output",
    )
    hybrid_parser = add_command(
        "hybrid",
        _run_hybrid,
        "predict with trees and residual filtering",
        "folder",
        "requests",
        "output",
    )
    hybrid_parser.add_argument(
        "--model-weight",
        type=float,
        default=HybridParams.model_weight,
        help="default: %(default)s",
    )
    _add_dataclass_options(hybrid_parser, ResidualParams)
    for subparser in (model_parser, hybrid_parser):
        subparser.add_argument(
            "--fill-strategy",
            choices=FILL_STRATEGIES,
            default=HybridParams.fill_strategy,
        )
        subparser.add_argument(
            "--out-of-range",
            choices=OUT_OF_RANGE_RULES,
            default=HybridParams.out_of_range,
        )
        _add_dataclass_options(subparser, TreeParams)
    for subparser in (similar_parser, item_parser, model_parser, hybrid_parser):
        subparser.add_argument(
            "--single-file",
            action="store_true",
            help="write one CSV file; for small reports",
        )

    load_parser = add_command(
        "load",
        _run_load,
        "load a folder of raw files into typed tables",
        "folder",
        "output",
    )
    for subparser in (model_parser, hybrid_parser, load_parser):
        _add_dataclass_options(subparser, FileNames, suffix="_file")

    query_parser = add_command(
        "query", _run_query, "run a named query on a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument("output")
    add_command("list", None, "list the named queries")
    return parser


def _add_dataclass_options(
    parser: argparse.ArgumentParser, params: type, suffix: str = ""
) -> None:
    """Add a command-line option for each field of the ``params`` dataclass."""
    for field in fields(params):
        option = f"--{field.name}{suffix}".replace("_", "-")
        parser.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def _params_from_args(
    params: type, args: argparse.Namespace, suffix: str = ""
) -> object:
    return params(
        **{field.name: getattr(args, field.name + suffix) for field in fields(params)}
    )


def _file_names_from_args(args: argparse.Namespace) -> FileNames:
    return _params_from_args(FileNames, args, suffix="_file")


def _model_options_from_args(args: argparse.Namespace) -> dict:
    return {
        "trees": _params_from_args(TreeParams, args),
        "fill_strategy": args.fill_strategy,
        "out_of_range": args.out_of_range,
    }
