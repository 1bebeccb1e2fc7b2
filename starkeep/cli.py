"""Load and query the retail warehouse from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from starkeep import retail
from starkeep.errors import LoadError
from starkeep.jobs.dimensions import load_backlog, load_dimension
from starkeep.jobs.facts import load_fact_backlog
from starkeep.jobs.ingest import ingest_files, load_fact_files, reload_staging
from starkeep.jobs.star import refresh_star, set_up_star
from starkeep.plans.dimensions.views import set_up_views
from starkeep.plans.index import discover_plans
from starkeep.session import build_session
from starkeep.sources.files import HadoopFileSystem
from starkeep.sources.warehouse import Warehouse

DIMENSIONS = {
    "products": retail.AUDITED_PRODUCTS,
    "cleaned-products": retail.CLEANED_PRODUCTS,
    "customers": retail.AUDITED_CUSTOMERS,
    "product-history": retail.PRODUCT_HISTORY,
    "customer-history": retail.CUSTOMER_HISTORY,
}

FEEDS = {
    "products": (reload_staging, retail.PRODUCT_FILES),
    "sales": (ingest_files, retail.SALES_FILES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a load failed and published nothing."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except LoadError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starkeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    load_time_args = argparse.ArgumentParser(add_help=False)
    load_time_args.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the batch's load time (default: now); give the same one to retry a batch safely",
    )

    add_command("set-up", _init_warehouse, warehouse_args).add_argument(
        "--namespace", default="retail"
    )

    dimension_parser = add_command(
        "load-dimension", _load_dimension, warehouse_args, load_time_args
    )
    dimension_parser.add_argument("dimension", choices=DIMENSIONS)
    dimension_parser.add_argument(
        "batch", nargs="?", help="Parquet data (default: what has been ingested)"
    )

    sales_parser = add_command(
        "load-sales", _load_sales, warehouse_args, load_time_args
    )
    sales_parser.add_argument(
        "delivery", nargs="?", help="CSV files (default: what has been ingested)"
    )

    refresh_parser = add_command(
        "refresh-star", _refresh_star, warehouse_args, load_time_args
    )
    refresh_parser.add_argument(
        "batch", help="a folder with any of the four stg_*.parquet tables"
    )

    ingest_parser = add_command("ingest", _ingest, warehouse_args, load_time_args)
    ingest_parser.add_argument("feed", choices=FEEDS)
    ingest_parser.add_argument("delivery", help="a folder of CSV files")

    add_command("show", _show_tables, warehouse_args).add_argument("table", nargs="?")

    add_command("plans", _list_plans)
    run_parser = add_command("run", _run_plan)
    run_parser.add_argument("plan", choices=discover_plans(), metavar="plan")
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet"
    )
    run_parser.add_argument(
        "--warehouse", help="where a plan that loads tables works, or resumes"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def _init_warehouse(options: argparse.Namespace) -> None:
    """Create the star schema's tables, keys, SQL namespace and views if they do not exist."""
    spark = build_session()
    set_up_star(spark, retail.SALES, options.warehouse, options.namespace)
    set_up_views(Warehouse(spark, options.warehouse), options.namespace)


def _load_dimension(options: argparse.Namespace) -> None:
    """Merge a batch into a Type 1 or Type 2 dimension."""
    spark = build_session()
    spec = DIMENSIONS[options.dimension]
    if options.batch:
        batch = spark.read.parquet(options.batch)
        report = load_dimension(batch, spec, options.warehouse, options.loaded_at)
    else:
        staged = Warehouse(spark, options.warehouse).read(spec.staging_table)
        report = load_backlog(staged, spec, options.warehouse)
        report.raise_if_refused()
    _print_load_status(not report.repeated)
    for action, member_count in sorted(report.action_counts().items()):
        print(f"{action}\t{member_count}")


def _load_sales(options: argparse.Namespace) -> None:
    """Append new sales from CSV files or the staging table to the fact table."""
    spark = build_session()
    feed = retail.SALES_FILES
    location = options.warehouse
    if options.delivery:
        fact = retail.SALES_FROM_FILES
        loaded = load_fact_files(
            spark, options.delivery, feed, fact, location, options.loaded_at
        )
    else:
        staged = Warehouse(spark, location).read(feed.staging_table)
        loaded = load_fact_backlog(staged, retail.SALES, location)
    _print_load_status(loaded)


def _refresh_star(options: argparse.Namespace) -> None:
    """Load one batch into the star schema's dimension and fact tables."""
    spark = build_session()
    paths = {
        name: f"{options.batch}/{name}.parquet"
        for name in retail.SALES.by_staging_table
    }
    fs = HadoopFileSystem(spark, options.batch)
    batch = {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if fs.exists(path)
    }
    if not batch:
        raise LoadError(f"{options.batch} holds none of {', '.join(paths)}")
    _print_load_status(
        refresh_star(batch, retail.SALES, options.warehouse, options.loaded_at)
    )


def _ingest(options: argparse.Namespace) -> None:
    """Ingest source files into staging, overwriting for products and appending for sales."""
    job, feed = FEEDS[options.feed]
    spark = build_session()
    _print_load_status(
        job(spark, options.delivery, feed, options.warehouse, options.loaded_at)
    )


def _show_tables(options: argparse.Namespace) -> None:
    """List the published tables, or show the first rows of one."""
    snapshot = Warehouse(build_session(), options.warehouse).snapshot()
    if options.table:
        snapshot.read(options.table).show(truncate=False)
    else:
        print(*snapshot.tables, sep="\n")


def _list_plans(_options: argparse.Namespace) -> None:
    """List the built-in jobs and reports."""
    descriptions = {
        name: inspect.getdoc(plan).splitlines()[0]
        for name, plan in discover_plans().items()
    }
    sys.stdout.write(
        "".join(
            f"{name:35}{description}\n" for name, description in descriptions.items()
        )
    )


def _run_plan(options: argparse.Namespace) -> None:
    """Run a built-in job or report without modifying its input."""
    plan = discover_plans()[options.plan]
    plan_kwargs = {"location": options.warehouse} if options.warehouse else {}
    if plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        sys.exit(f"{options.plan} takes no --warehouse")
    result = plan(build_session(), options.data_dir, **plan_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _print_load_status(loaded: bool) -> None:
    print("loaded" if loaded else "already loaded")
