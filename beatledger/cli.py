"""Command-line interface. Run ``beatledger --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from beatledger.bronze.inferred import describe_fields, load_inferred
from beatledger.datasets import DATASET_NAMES, SEARCHES, get_dataset
from beatledger.gold import star
from beatledger.gold.store import GOLD_TABLES, csv_export, refresh
from beatledger.ingest import requests, responses, serving
from beatledger.models.arrests import backtest
from beatledger.operators.stacking import union_by_name
from beatledger.plans import reporting, runs, upkeep
from beatledger.queries import discover_queries
from beatledger.session import build_session
from beatledger.silver.store import silver_table
from beatledger.sources import imports
from beatledger.sources.lake import Lake
from beatledger.streaming import jobs

Command = Callable[[argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and show or save the DataFrame it returns."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatledger").setLevel(logging.INFO)
    result_df = options.command(options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _pending(options: argparse.Namespace) -> DataFrame:
    """List the inbox's pending fetch requests with their API resources."""
    lake = _lake(options)
    return requests.pending(
        lake.inbox.fetch_requests(), lake.fetch_log(), lake.inbox.cities()
    )


def _land(options: argparse.Namespace) -> DataFrame:
    """Land, log and load the inbox's responses, and report the status of each."""
    lake = _lake(options)
    ingest = responses.land if options.raw_only else runs.responses_to_bronze
    return ingest(lake, lake.inbox.responses(), lake.inbox.cities())


def _serve(options: argparse.Namespace) -> DataFrame:
    """Serve inbox requests from the fetch log or inbox responses, load their folders, and report their status."""
    lake = _lake(options)
    statuses_df = serving.serve_requests(lake)
    runs.load_served_folders(lake)
    return statuses_df


def _import_folders(options: argparse.Namespace) -> None:
    """Copy JSON lines from SOURCE/<dataset>/<folder>/*.json into the raw zone."""
    lake = _lake(options)
    lake.raw.land_bundled(imports.read_folder_lines(lake.spark, options.source))


def _import_table(options: argparse.Namespace) -> None:
    """Copy the rows of an external bronze table into the raw zone."""
    lake = _lake(options)
    df = lake.spark.read.load(options.source, options.format)
    lake.raw.land_bundled(
        imports.table_to_json_lines(
            df, get_dataset(options.dataset), file_name=options.source
        )
    )


def _load_inferred(options: argparse.Namespace) -> DataFrame:
    """Load a landed dataset, declared or not, using schema inference, and describe the stored columns."""
    return describe_fields(load_inferred(_lake(options), options.data_type))


def _silver(options: argparse.Namespace) -> DataFrame:
    """Load new raw folders into bronze and then silver."""
    lake = _lake(options)
    return union_by_name(
        [runs.raw_to_silver(lake, name) for name in options.dataset or DATASET_NAMES]
    )


def _gold(options: argparse.Namespace) -> DataFrame:
    """Rebuild the gold tables for one task or all tasks."""
    lake = _lake(options)
    return runs.compute_table_totals(
        lake, runs.silver_to_gold(lake, options.task, options.changes_only)
    )


def _refresh(options: argparse.Namespace) -> None:
    """Refresh one gold table from silver, creating it if it doesn't exist."""
    refresh(_lake(options), GOLD_TABLES[options.table])


def _run(options: argparse.Namespace) -> DataFrame:
    """Run the full raw-to-gold pipeline for newly landed crimes and searches."""
    lake = _lake(options)
    return runs.compute_table_totals(lake, runs.raw_to_gold(lake))


def _monthly(options: argparse.Namespace) -> DataFrame:
    """Ingest the inbox's crime responses, refresh the trend table, and show the changed counts."""
    lake = _lake(options)
    trend_df = runs.responses_to_trend(
        lake, lake.inbox.responses(), lake.inbox.cities()
    )
    return trend_df.filter("crime_count != count_before")


def _withdraw(options: argparse.Namespace) -> DataFrame:
    """Delete crimes missing in a later fetch from silver and gold, and show where deletions occurred."""
    return runs.withdraw_crimes(_lake(options)).filter("withdrawn > 0")


def _reports(options: argparse.Namespace) -> DataFrame:
    """Refresh silver, gold, their catalog entries and the CSV exports, and show what was published."""
    return reporting.publish_reports(_lake(options), options.to)


def _star(options: argparse.Namespace) -> None:
    """Refresh the fact and dimension tables for BI tools from silver."""
    star.load_star(_lake(options))


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as files arrive."""
    trigger = jobs.TriggerConfig(options.files_per_batch, options.interval)
    jobs.await_all(jobs.STREAMS[options.name](_lake(options), trigger))


def _train(options: argparse.Namespace) -> DataFrame:
    """Train and save the arrest model, store its scores for the holdout searches, and show evaluation metrics."""
    lake = _lake(options)
    return backtest(
        lake, silver_table(lake, SEARCHES).read(), options.scored_from
    ).quality


def _show(options: argparse.Namespace) -> DataFrame:
    """Show a gold table, latest month and largest count first."""
    return GOLD_TABLES[options.table].for_reading(_lake(options))


def _export(options: argparse.Namespace) -> None:
    """Export a gold table as CSV to a stable path, and print the path."""
    lake = _lake(options)
    export = csv_export(lake, options.table, options.to)
    export.replace(GOLD_TABLES[options.table].for_reading(lake))
    print(export.path)


def _sql(options: argparse.Namespace) -> DataFrame:
    """Register all the lake's tables in the catalog, and run a SQL statement against them."""
    lake = _lake(options)
    upkeep.register_all_tables(lake)
    lake.spark.catalog.setCurrentDatabase(lake.database.name)
    return lake.spark.sql(options.statement)


def _superseded(options: argparse.Namespace) -> None:
    """Print the folders that are no longer referenced by any table."""
    for folder in upkeep.list_superseded_folders(_lake(options)):
        print(folder)


def _query(options: argparse.Namespace) -> DataFrame:
    """Run a named query on a lake or an extract without modifying it."""
    query = discover_queries()[options.name]
    defaults = _get_query_defaults(query)
    overrides = dict(options.parameters)
    if unknown := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(sorted(unknown))}"
        )
    kwargs = {
        name: text if isinstance(defaults[name], str) else json.loads(text)
        for name, text in overrides.items()
    }
    return query(_session(options), options.folder, **kwargs)


def _list(_: argparse.Namespace) -> None:
    """List the named queries and their parameters."""
    for name, query in discover_queries().items():
        print(
            name,
            *[
                f"[{key}={json.dumps(value)}]"
                for key, value in _get_query_defaults(query).items()
            ],
        )
        print("   ", _summary(query))


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="save the whole result in this new folder, as Parquet",
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="otherwise show so many of its rows"
    )
    lake_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    lake_parser.add_argument("root", help="the root folder of the lake")
    lake_parser.add_argument(
        "--database", help="the catalog database for the lake's tables"
    )

    parser = argparse.ArgumentParser(
        "beatledger", description="A lakehouse for crime and stop-and-search records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, parent: argparse.ArgumentParser = lake_parser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[parent],
            help=_summary(command),
            description=_summary(command),
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("pending", _pending)
    add_command("land", _land).add_argument(
        "--raw-only", action="store_true", help="leave the loading to the bronze stream"
    )
    add_command("serve", _serve)
    add_command("import-folders", _import_folders).add_argument("source")
    import_parser = add_command("import-table", _import_table)
    import_parser.add_argument("dataset", choices=DATASET_NAMES)
    import_parser.add_argument("source")
    import_parser.add_argument(
        "--format", default="parquet", help="any format that the session can read"
    )
    add_command("load-inferred", _load_inferred).add_argument("data_type")
    add_command("silver", _silver).add_argument(
        "--dataset", action="append", choices=DATASET_NAMES, help="by default all"
    )
    gold_parser = add_command("gold", _gold)
    gold_parser.add_argument(
        "--task", choices=[runs.ALL_TASKS, *runs.GOLD_TASKS], default=runs.ALL_TASKS
    )
    gold_parser.add_argument(
        "--changes-only",
        action="store_true",
        help="skip the tables and months that are up to date",
    )
    add_command("refresh", _refresh).add_argument("table", choices=GOLD_TABLES)
    add_command("run", _run)
    add_command("monthly", _monthly)
    add_command("withdraw", _withdraw)
    add_command("star", _star)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=jobs.STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="like '5 minutes'; without it, end when the files are worked off",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=jobs.TriggerConfig.files_per_batch
    )
    add_command("train", _train).add_argument(
        "scored_from", help="the first day to hold out from training, as yyyy-MM-dd"
    )
    add_command("show", _show).add_argument("table", choices=GOLD_TABLES)
    export_parser = add_command("export", _export)
    export_parser.add_argument("table", choices=GOLD_TABLES)
    for command_parser in (export_parser, add_command("reports", _reports)):
        command_parser.add_argument(
            "--to",
            metavar="FOLDER",
            help="where the CSV folders go; by default into the lake",
        )
    add_command("sql", _sql).add_argument("statement", nargs="?", default="SHOW TABLES")
    add_command("superseded", _superseded)
    query_parser = add_command("query", _query, common_parser)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "parameters", nargs="*", type=_parse_key_value, metavar="KEY=VALUE"
    )
    add_command("list", _list, argparse.ArgumentParser(add_help=False))
    return parser


def _session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _lake(options: argparse.Namespace) -> Lake:
    return Lake(_session(options), options.root, database=options.database)


def _get_query_defaults(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
