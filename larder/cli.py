"""The command line for operating a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.assistant.answers import answer_texts
from larder.operators.filters import require_columns
from larder.plans import access, changes, merges, rebuild, refresh
from larder.plans.projection import DumpsRefused
from larder.plans.warehouse import MODES, Warehouse
from larder.quality.acceptance import verify_warehouse
from larder.quality.rules import verify_data_contract
from larder.runtime import session_builder
from larder.schemas import LINEAGE_COLUMNS, RAW_COLUMNS
from larder.sources.inputs import read_input, stream_input
from larder.streaming import brand_mart, products
from larder.streaming.sinks import run_available_now

_MAX_DISPLAY_ROWS = 100

_UPDATE_STREAMS = {
    "staging": products.ingest_staging,
    "fact": products.upsert_fact,
    "brand-mart": brand_mart.maintain_brand_mart,
    "daily-edits": products.count_daily_edits,
    "delivery-quality": products.check_deliveries,
}


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load gzip dumps and rebuild every table."""
    refresh.refresh_warehouse(
        warehouse,
        options.source,
        row_cap=options.rows,
        capped=not options.all_rows,
        force=options.force,
        checksum=options.checksum,
        strict=options.strict,
        crlf=options.crlf,
        allow_empty=options.allow_empty,
    )
    rebuild.describe_tables(warehouse).show(truncate=False)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the transform chain, or some of its stages, on what is landed, and take merged deliveries in again."""
    rebuild.rebuild_warehouse(warehouse, options.stages)
    if "core" in options.stages and not options.without_deliveries:
        merges.replay_deliveries(warehouse)


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a Parquet delivery of raw updates into the fact and the marts."""
    updates = require_columns(
        warehouse.spark.read.parquet(options.delivery), [*LINEAGE_COLUMNS, *RAW_COLUMNS]
    )
    changes.build_change_feed(merges.merge_delivery(warehouse, updates)).groupBy(
        "change_type"
    ).count().show()


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take in the product updates that have arrived since this job last ran."""
    updates = stream_input(warehouse.spark, options.inputs, "product_updates")
    run_available_now(_UPDATE_STREAMS[options.job](warehouse, updates))


def _verify(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """Show the acceptance checks and the rules; exit with 1 if an enforced rule fails."""
    verify_warehouse(warehouse).show(truncate=False)
    verdict = verify_data_contract(warehouse)
    verdict.rules.show(truncate=False)
    return 0 if verdict.passed else 1


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a query against the warehouse's tables by their bare names."""
    parameters = dict(pair.split("=", 1) for pair in options.parameter)
    rows = access.query_tables(warehouse, options.statement, parameters)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _ask(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Answer a question in plain words; exit with 1 if the assistant declines it."""
    entries = read_input(warehouse.spark, options.inputs, "warehouse_entries")
    outcome = answer_texts(warehouse, [options.question], entries).questions.first()
    print(outcome.sql_text or outcome.status)
    if outcome.sql_text:
        access.query_tables(warehouse, outcome.sql_text).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    return 0 if outcome.sql_text else 1


def _dictionary(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Show the tables' columns, types and comments."""
    access.data_dictionary(warehouse).show(_MAX_DISPLAY_ROWS, truncate=False)


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the folders that later runs have superseded, for a retention job to remove."""
    for folder in warehouse.unused_folders():
        print(folder.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Operate a product-catalog warehouse."
    )
    parser.add_argument("--root", required=True, help="storage root, as a path or URI")
    parser.add_argument(
        "--dataset", default="catalog", help="names the schemas and folders"
    )
    parser.add_argument(
        "--mode", choices=MODES, default="sample", help="which raw folder to use"
    )
    parser.add_argument(
        "--raw-parquet", help="Parquet raw records to use in place of landed CSV files"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    load = command(_refresh)
    load.add_argument("source", help="a gzip dump, or a folder of them")
    cap = load.add_mutually_exclusive_group()
    cap.add_argument(
        "--rows",
        type=int,
        help="load only this many records; a sample has 250,000 by default",
    )
    cap.add_argument(
        "--all-rows", action="store_true", help="load every record in sample mode too"
    )
    load.add_argument(
        "--force",
        action="store_true",
        help="land the dumps again even if a finished landing exists",
    )
    load.add_argument(
        "--checksum", action="store_true", help="note SHA-256 checksums in the manifest"
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on a rejected dump or an unclosed quote",
    )
    load.add_argument(
        "--crlf", action="store_true", help="accept records that end in CR LF"
    )
    load.add_argument(
        "--allow-empty",
        action="store_true",
        help="empty the warehouse if no dump is usable",
    )

    chain = command(_rebuild)
    chain.add_argument(
        "--stages",
        nargs="+",
        choices=list(rebuild.STAGES),
        default=list(rebuild.STAGES),
    )
    chain.add_argument(
        "--without-deliveries",
        action="store_true",
        help="leave them out until the next merge",
    )

    command(_merge).add_argument(
        "delivery", help="a Parquet file or folder of product updates"
    )
    command(_verify)

    stream = command(_stream)
    stream.add_argument("job", choices=list(_UPDATE_STREAMS))
    stream.add_argument("inputs", help="the folder that holds product_updates.parquet")

    query = command(_sql)
    query.add_argument("statement")
    query.add_argument(
        "--parameter",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a value for :NAME",
    )
    query.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )

    ask = command(_ask)
    ask.add_argument("question")
    ask.add_argument("inputs", help="the folder that holds warehouse_entries.parquet")

    command(_dictionary)
    command(_unused)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = spark or session_builder().getOrCreate()
    warehouse = Warehouse(
        spark, options.root, options.dataset, options.mode, options.raw_parquet
    )
    try:
        return options.run(warehouse, options) or 0
    except (DumpsRefused, FileNotFoundError) as error:
        logging.getLogger("larder").error("%s", error)
        return 1
