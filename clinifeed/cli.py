"""Command-line interface with one function per command. Failures exit with a non-zero status."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.catalog import PARSERS, get_job_parameters, get_named_jobs
from clinifeed.countries import DEFAULT_COUNTRIES, Countries
from clinifeed.database.connection import Database
from clinifeed.database.load import publish
from clinifeed.operators.latest import MergePolicy
from clinifeed.operators.screening import Rules
from clinifeed.plans import etl
from clinifeed.plans.load import load
from clinifeed.plans.maintenance import compact, retract
from clinifeed.plans.validate import validate
from clinifeed.session import build_session, overridden
from clinifeed.sources.landing import get_scan_settings
from clinifeed.sources.warehouse import Warehouse
from clinifeed.streaming.jobs import watch_landing
from clinifeed.streaming.sink import WarehouseSink
from clinifeed.tables.country_tables import CountryTables
from clinifeed.tables.delivery_log import DeliveryLog
from clinifeed.tables.staging import Staging
from clinifeed.tables.views import register_views

ARGUMENTS = {
    "landing": {"help": "a folder of delivered files, or one file"},
    "warehouse": {"help": "the folder that holds the tables"},
    "connection": {
        "type": Path,
        "help": "a JSON file with the JDBC 'url' and its 'properties'",
    },
    "load_date": {
        "type": date.fromisoformat,
        "help": "the run date of the load, as yyyy-mm-dd",
    },
    "query": {"help": "Spark SQL"},
    "name": {"help": "a name that 'clinifeed jobs' lists"},
    "data": {"help": "a folder of Parquet input tables, or a warehouse"},
    "parameters": {
        "nargs": "*",
        "help": "such as as_of=2025-01-01; 'clinifeed jobs' lists them",
    },
    "--run-date": {"type": date.fromisoformat, "help": "yyyy-mm-dd; by default today"},
    "--batch": {
        "help": "take all files, even those taken before, once under this name"
    },
    "--own-ids": {
        "action": "store_true",
        "help": "number each country table's rows from 1",
    },
    "--countries": {"help": "a Parquet table of code, country_name and allow_listed"},
    "--policy": {
        "type": MergePolicy,
        "choices": list(MergePolicy),
        "default": MergePolicy.LAST_BATCH,
        "help": "what places a customer when a late row is older than the stored one",
    },
    "--strip-fields": {
        "action": "store_true",
        "help": "forgive white space around values",
    },
    "--fail-on-refusal": {
        "action": "store_true",
        "help": "store nothing if any file is refused",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it, take what has arrived and end"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, show the first rows"
    },
}
_INGEST_OPTIONS = (
    "--run-date",
    "--batch",
    "--countries",
    "--strip-fields",
    "--fail-on-refusal",
)


def run_command(given: Namespace) -> None:
    """Validate new files in a landing directory, then update all tables."""
    previous_batch_number = DeliveryLog(_warehouse(given)).last_number
    warehouse = etl.run(
        build_session(),
        given.landing,
        given.warehouse,
        given.run_date,
        countries=_load_countries(given),
        policy=given.policy,
        batch=given.batch,
        rules=_build_rules(given),
        own_ids=given.own_ids,
    )
    _show_load_summary(warehouse, previous_batch_number)


def validate_command(given: Namespace) -> None:
    """Validate new files in a landing directory and append the valid ones to staging."""
    warehouse = _warehouse(given)
    countries = _load_countries(given)
    previous_batch_number = DeliveryLog(warehouse).last_number
    validate(
        warehouse,
        given.landing,
        given.run_date,
        countries,
        given.batch,
        _build_rules(given),
    )
    _show_load_summary(warehouse, previous_batch_number)


def load_command(given: Namespace) -> None:
    """Bring the current countries and the country tables up to date from staging."""
    warehouse = _warehouse(given)
    if given.own_ids:
        CountryTables(warehouse).use_own_sequences()
    load(warehouse, given.run_date, _load_countries(given), given.policy)


def watch_command(given: Namespace) -> None:
    """Validate and load each file that arrives in a landing directory, exactly once."""
    spark = build_session()
    sink = WarehouseSink(given.warehouse, given.interval)
    with overridden(spark, get_scan_settings(spark)):
        watch_landing(
            spark, given.landing, sink, _load_countries(given)
        ).awaitTermination()


def publish_command(given: Namespace) -> None:
    """Write new staging rows to a relational database and run the load stage there."""
    database = Database(build_session(), **json.loads(given.connection.read_text()))
    publish(_warehouse(given), database, given.run_date, _load_countries(given))


def refresh_command(given: Namespace) -> None:
    """Measure age and days since consultation anew in all country tables."""
    CountryTables(_warehouse(given)).refresh(given.run_date)


def backfill_command(given: Namespace) -> None:
    """Backfill the tables of newly configured countries from the processed history."""
    warehouse = _warehouse(given)
    CountryTables(warehouse).backfill(
        Staging(warehouse).rows(), _load_countries(given), given.run_date
    )


def retract_command(given: Namespace) -> None:
    """Roll back one load and restore the current-country records it overwrote."""
    retract(_warehouse(given), given.load_date, given.policy)


def compact_command(given: Namespace) -> None:
    """Compact the tables' small files and list the superseded directories."""
    warehouse = _warehouse(given)
    compact(warehouse)
    print(*warehouse.superseded_folders(), sep="\n")


def sql_command(given: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    register_views(_warehouse(given))
    _write_or_show(build_session().sql(given.query), given)


def job_command(given: Namespace) -> None:
    """Run one of the named jobs."""
    if not (job := get_named_jobs().get(given.name)):
        raise SystemExit(
            f"there is no job named {given.name}; 'clinifeed jobs' lists them"
        )
    defaults, overrides = get_job_parameters(job), {}
    for name, _, raw_value in (setting.partition("=") for setting in given.parameters):
        if name not in defaults:
            raise SystemExit(f"{given.name} has no parameter {name}")
        overrides[name] = PARSERS[type(defaults[name])](raw_value)
    _write_or_show(job(build_session(), given.data, **overrides), given)


def jobs_command(_: Namespace) -> None:
    """List the named jobs with their parameters."""
    for name, job in get_named_jobs().items():
        defaults = (
            f"[{parameter}={value}]"
            for parameter, value in get_job_parameters(job).items()
        )
        print(f"{name:31}", job.__doc__.splitlines()[0], *defaults)


COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "run": (
        run_command,
        ("landing", "warehouse", *_INGEST_OPTIONS, "--policy", "--own-ids"),
    ),
    "validate": (validate_command, ("landing", "warehouse", *_INGEST_OPTIONS)),
    "load": (
        load_command,
        ("warehouse", "--run-date", "--countries", "--policy", "--own-ids"),
    ),
    "watch": (watch_command, ("landing", "warehouse", "--countries", "--interval")),
    "publish": (
        publish_command,
        ("warehouse", "connection", "--run-date", "--countries"),
    ),
    "refresh": (refresh_command, ("warehouse", "--run-date")),
    "backfill": (backfill_command, ("warehouse", "--run-date", "--countries")),
    "retract": (retract_command, ("warehouse", "load_date", "--policy")),
    "compact": (compact_command, ("warehouse",)),
    "sql": (sql_command, ("warehouse", "query", "--output")),
    "job": (job_command, ("name", "data", "parameters", "--output")),
    "jobs": (jobs_command, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = ArgumentParser(
        prog="clinifeed", description="Load clinics' consultation feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(action=handler, run_date=date.today())
    given = parser.parse_args(argv)
    given.action(given)


def _warehouse(given: Namespace) -> Warehouse:
    return Warehouse(build_session(), given.warehouse)


def _load_countries(given: Namespace) -> Countries:
    if given.countries is None:
        return DEFAULT_COUNTRIES
    return Countries.from_table(build_session().read.parquet(given.countries))


def _build_rules(given: Namespace) -> Rules:
    return Rules(strip_fields=given.strip_fields, fail_on_refusal=given.fail_on_refusal)


def _show_load_summary(warehouse: Warehouse, previous_batch_number: int) -> None:
    log = DeliveryLog(warehouse)
    if log.last_number == previous_batch_number:
        print("No new files.")
        return
    files_df = log.rows().filter(F.col("batch_number") > previous_batch_number)
    sum_exprs = (F.sum(name).alias(name) for name in ("data_lines", "valid_rows"))
    files_df.groupBy("status").agg(F.count("*").alias("files"), *sum_exprs).orderBy(
        "status"
    ).show()


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(truncate=False)
