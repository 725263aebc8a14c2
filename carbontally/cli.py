"""Command-line interface. Data quality commands exit with status 1 if a check reports an error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carbontally.models.build import ModelBuild
from carbontally.models.catalog import LAYERS
from carbontally.models.ledger import SOURCES
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.sizing import is_plain_scan
from carbontally.quality.checks import has_errors
from carbontally.quality.jobs import check_source_freshness
from carbontally.quality.suite import CHECKS, check_published
from carbontally.registry import JOBS
from carbontally.session import get_session, local_session
from carbontally.sources.origins import CatalogTable
from carbontally.sources.regions import load_region_seed
from carbontally.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 40
_SOURCE_OPTIONS = dict(zip(("bills", "usage", "regions"), SOURCES))


def main(argv: Sequence[str] | None = None) -> int:
    args = _create_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("carbontally").setLevel(logging.INFO)
    result = args.action(
        local_session(args.local) if args.local else get_session(), args
    )
    result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return int(args.command in ("test", "freshness") and has_errors(result))


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carbontally", description="Cloud carbon accounting."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    data, output = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    data.add_argument("--data", required=True, help="folder with the input tables")
    output.add_argument("--output", required=True, help="folder for the stored tables")

    models = argparse.ArgumentParser(add_help=False, parents=[data, output])
    for option, source in _SOURCE_OPTIONS.items():
        models.add_argument(
            f"--{option}", metavar="TABLE", help=f"{source.name} from the catalog"
        )

    commands.add_parser("list", help="list every job")

    run = commands.add_parser(
        "run", parents=[data, output], help="run a job and store its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.set_defaults(action=_run)

    build = commands.add_parser("build", parents=[models], help="build the models")
    build.add_argument(
        "--layer", choices=LAYERS, action="append", help="default: all layers"
    )
    build.add_argument(
        "--resume", action="store_true", help="keep tables that are finished"
    )
    build.add_argument("--database", help="catalog database in which to list the marts")
    build.add_argument(
        "--keep-allocation", action="store_true", help="store its sums for --resume"
    )
    build.set_defaults(action=_run_build)

    test = commands.add_parser(
        "test", parents=[models], help="test the models as they stand"
    )
    test.add_argument(
        "--warn-above", type=int, default=0, help="failures that pass unremarked"
    )
    test.add_argument(
        "--error-above", type=int, default=0, help="failures that only warn"
    )
    test.set_defaults(action=_run_checks)

    freshness = commands.add_parser(
        "freshness", parents=[data], help="grade the sources' age now"
    )
    freshness.set_defaults(
        action=lambda spark, args: check_source_freshness(
            spark, args.data, [datetime.now(UTC)]
        )
    )

    seed = commands.add_parser(
        "seed", parents=[output], help="store the region list from a CSV"
    )
    seed.add_argument("file")
    seed.set_defaults(
        action=lambda spark, args: load_region_seed(
            Warehouse(spark, args.output), args.file
        )
    )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job and write its result to ``results/<job>``, unless the job already wrote it."""
    job = JOBS[args.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output) if writes_tables else job(spark, args.data)
    )
    if writes_tables and is_plain_scan(result):
        return result
    return Warehouse(spark, args.output).publish(f"results/{args.job}", result)


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build = _create_model_build(spark, args)
    layers = args.layer or list(LAYERS)
    build.run(layers, args.resume, args.keep_allocation)
    if args.database and "marts" in layers:
        build.register_marts(args.database)
    return build.describe([name for layer in layers for name in LAYERS[layer]])


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    checks = [
        replace(c, warn_above=args.warn_above, error_above=args.error_above)
        for c in CHECKS
    ]
    return checkpoint(check_published(_create_model_build(spark, args), checks))


def _create_model_build(spark: SparkSession, args: argparse.Namespace) -> ModelBuild:
    table_names = {
        source.name: getattr(args, option) for option, source in _SOURCE_OPTIONS.items()
    }
    tables = {
        source: CatalogTable(spark, name)
        for source, name in table_names.items()
        if name
    }
    return ModelBuild.from_folder(Warehouse(spark, args.output), args.data, **tables)
