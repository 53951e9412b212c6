"""Analyze table dependencies in a bronze / silver / gold data lake."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakedeps.functions.names import LAYERS
from lakedeps.plans.exports import run_manifest_job, create_snapshot
from lakedeps.plans.lineage_build import run_lineage_job
from lakedeps.plans.rename import run_rename_job
from lakedeps.queries import all_queries
from lakedeps.queries.changes import release_check_job
from lakedeps.session import get_session
from lakedeps.sources.catalog import create_database, load_table
from lakedeps.sources.objects import scan_objects, scan_scripts, write_objects
from lakedeps.sources.snapshot import SCHEMAS, read_scripts, read_table
from lakedeps.streaming import activity, scripts
from lakedeps.streaming.runner import read_feed

log = logging.getLogger(__name__)

_HELP = {
    **{layer: f"the folder of the {layer} scripts" for layer in LAYERS},
    "root": "the folder or URI that the other folders, and the paths in the results, are relative to",
    "file-list": "a Parquet inventory of the store, with each file's name and size, to use instead of listing it",
    "owners": "a Parquet table that gives each script's path an owner_team",
    "prefix": "plain text that the files' relative paths start with",
    "old-name": "the table to rename, as database.table",
    "new-name": "its new name, spelled as it shall appear in the scripts",
    "database": "the database to save tables in",
    "location": "where to create the database if it is new",
    "listing": "a Parquet listing of the catalog, to use instead of the live one",
    "snapshot": "the folder that holds the snapshot's Parquet tables",
    "changes": "the folder in which Parquet files of script changes land",
    "statements": "the folder in which Parquet files of logged statements land",
    "runs": "the folder in which Parquet files of load runs land",
    "output": "the folder to write to",
    "folder": "the folder to save files in",
    "interval": "keep running, with a batch this often, such as '1 minute'; by default stop when caught up",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The Spark master and configuration come from ``spark-submit``."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakedeps").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the layer tables, the lineage edges and the column inventory."""
    create_database(spark, args.database, args.location)
    listing = (
        spark.read.schema(SCHEMAS["table_schemas"]).parquet(args.listing)
        if args.listing
        else None
    )
    scan_options = {"root": args.root, "file_list": _read_file_list(spark, args)}
    run_lineage_job(
        spark,
        _layer_folders(args),
        args.database,
        listing=listing,
        resume=args.resume,
        **scan_options,
    )


def _manifest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each layer's scripts and their dependencies as JSON."""
    run_manifest_job(
        spark,
        _layer_folders(args),
        args.output,
        root=args.root,
        file_list=_read_file_list(spark, args),
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the script files and the live catalog as a queryable snapshot."""
    owners = spark.read.parquet(args.owners) if args.owners else None
    create_snapshot(
        scan_scripts(
            spark, _layer_folders(args), args.root, _read_file_list(spark, args)
        ),
        args.output,
        owners,
    )


def _mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy files matching a path prefix from one store to another."""
    files = scan_objects(spark, args.root, args.prefix, _read_file_list(spark, args))
    log.info("Copied %d files", write_objects(files, args.output))


def _rename(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write copies of the scripts that reference a table, with the table name replaced."""
    scan_options = {"root": args.root, "file_list": _read_file_list(spark, args)}
    patched = run_rename_job(
        spark,
        _layer_folders(args),
        args.old_name,
        args.new_name,
        args.output,
        **scan_options,
    )
    log.info("Patched %d files", patched.count())


def _check_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the new, fixed and remaining issues for a snapshot's changes, and fail if any are new."""
    create_database(spark, args.database, args.location)
    release_check_job(spark, args.snapshot, args.database)
    if load_table(spark, args.database, "release_status").first().failed:
        raise SystemExit(1)


def _watch_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update lineage incrementally as new script files arrive."""
    files = scripts.read_script_files(spark, _layer_folders(args), args.root)
    scripts.start_file_lineage(files, args.output, args.interval).awaitTermination()


def _watch_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each script's lineage edges from a change feed of upserts and deletes."""
    deployed = read_scripts(spark, args.snapshot)
    changes = read_feed(spark, "script_changes", args.changes)
    scripts.start_script_edges(
        deployed, changes, args.output, args.interval
    ).awaitTermination()


def _watch_violations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Alert on saved scripts that introduce a layer violation."""
    deployed = read_scripts(spark, args.snapshot)
    changes = read_feed(spark, "script_changes", args.changes)
    systems = read_table(spark, args.snapshot, "source_systems")
    scripts.start_layer_alerts(
        deployed, changes, systems, args.output, args.interval
    ).awaitTermination()


def _watch_reads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count hourly reads per table from the statement log."""
    statements = read_feed(spark, "statement_log", args.statements)
    activity.start_hourly_reads(
        statements, args.output, args.interval
    ).awaitTermination()


def _watch_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag reads of a table while it is being loaded."""
    statements = read_feed(spark, "statement_log", args.statements)
    runs = read_feed(spark, "load_runs", args.runs)
    activity.start_reads_during_load(
        statements, runs, args.output, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a snapshot, and show the first rows or write the full result as Parquet."""
    query = all_queries()[args.query]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _query_parameters(query)
    }
    if options.get("database"):
        create_database(spark, options["database"])
    result = query(spark, args.snapshot, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakedeps",
        description=__doc__,
        fromfile_prefix_chars="@",
        epilog="An argument @FILE stands for the options in that file, one --name=value on each line.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: Sequence[str], optional: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}",
                required=option in required,
                default="",
                help=_HELP[option],
            )
        return subparser

    build_parser = add_command(
        "build",
        _build,
        [*LAYERS, "database"],
        ["root", "file-list", "location", "listing"],
    )
    build_parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last table that a stopped build finished",
    )
    add_command("manifest", _manifest, [*LAYERS, "output"], ["root", "file-list"])
    add_command(
        "snapshot", _snapshot, [*LAYERS, "output"], ["root", "file-list", "owners"]
    )
    add_command("mirror", _mirror, ["root", "output"], ["prefix", "file-list"])
    add_command(
        "rename",
        _rename,
        [*LAYERS, "old-name", "new-name", "output"],
        ["root", "file-list"],
    )
    add_command("check-release", _check_release, ["snapshot", "database"], ["location"])
    add_command("watch-files", _watch_files, [*LAYERS, "output"], ["root", "interval"])
    add_command(
        "watch-changes", _watch_changes, ["snapshot", "changes", "output"], ["interval"]
    )
    add_command(
        "watch-violations",
        _watch_violations,
        ["snapshot", "changes", "output"],
        ["interval"],
    )
    add_command("watch-reads", _watch_reads, ["statements", "output"], ["interval"])
    add_command(
        "watch-loads", _watch_loads, ["statements", "runs", "output"], ["interval"]
    )
    _add_queries(add_command("query", _query, [], []))
    return parser


def _add_queries(parser: argparse.ArgumentParser) -> None:
    """Register a subcommand for each query, with a flag for each query-specific parameter."""
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="name")
    for name, query in all_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument("--snapshot", required=True, help=_HELP["snapshot"])
        subparser.add_argument("--output", help="a new folder for the result")
        for parameter in _query_parameters(query):
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                arg_type = (
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                )
                help_text = _HELP.get(parameter.name, "default: %(default)s")
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )


def _query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _layer_folders(args: argparse.Namespace) -> dict[str, str]:
    return {layer: getattr(args, layer) for layer in LAYERS}


def _read_file_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.file_list) if args.file_list else None
