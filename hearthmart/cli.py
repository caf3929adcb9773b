"""Command-line interface: `python -m hearthmart <command>`.

The exit status is 0 on success, 1 if a quality check failed or a step raised, and 2 for usage errors.
A handler's docstring is used as its command's help text. Handlers return False if a check failed.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from hearthmart.catalog import get_named_queries
from hearthmart.marts import cards
from hearthmart.marts.inputs import Bronze
from hearthmart.plans.daily import Check, DailyJob, Gate, Step
from hearthmart.plans.export import read_copies
from hearthmart.plans.imports import import_run_files
from hearthmart.plans.publish import republish_repaired
from hearthmart.plans.rebuild import audit_and_publish, offer_to_sql, stored_models
from hearthmart.plans.retraction import retract_replays
from hearthmart.session import build_session
from hearthmart.settings import Settings, SettingsError
from hearthmart.sources.compaction import compact_by_run
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS
from hearthmart.streaming.live_tables import LIVE_TABLES, update_live_table

MAX_DISPLAY_ROWS = 60

Handler = Callable[[Namespace], bool | None]

_BRONZE_TABLES = {table.name: table for table in (BRONZE_LISTINGS, BRONZE_INDICATORS)}
_STEP_SUMMARIES = {
    Step.PUBLISH: "Send the source files to the topic.",
    Step.DRAIN: "Land the topic's unread messages in bronze.",
    Step.REBUILD: "Rebuild the five gold tables from bronze.",
    Step.EXPORT: "Copy the gold tables to the warehouse.",
}


def _build_job(args: Namespace) -> DailyJob:
    return Settings.load(args.settings).daily_job(build_session())


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _daily(args: Namespace) -> bool:
    """Run or resume the whole daily job."""
    return _build_job(args).run(args.day, args.stop_after) in (Gate.PASSED, None)


def _step(args: Namespace) -> None:
    job = _build_job(args)
    job.run_step(Step(args.command), job.new_run_id())


def _test(args: Namespace) -> bool:
    """Run the column tests on silver and gold."""
    return _build_job(args).passes(Check.COLUMN_TESTS)


def _validate(args: Namespace) -> bool:
    """Validate the national overview in the warehouse."""
    return _build_job(args).passes(Check.EXPECTATIONS)


def _audit(args: Namespace) -> bool:
    """Rebuild gold from the valid rows and publish it only if all checks pass."""
    lake = _build_job(args).lake
    return audit_and_publish(Bronze.read(lake.spark, lake.root), lake.gold, lake.audits)


def _replay(args: Namespace) -> None:
    """Repair and republish the messages that a run rejected."""
    job = _build_job(args)
    republish_repaired(job.lake, job.topic, args.run_id)


def _retract(args: Namespace) -> None:
    """Remove duplicate writes of runs from bronze and correct the marts."""
    _write_or_show(retract_replays(_build_job(args).lake), args)


def _live(args: Namespace) -> None:
    """Update a live table with new messages from the topic."""
    job = _build_job(args)
    _write_or_show(update_live_table(args.table, job.topic, job.lake), args)


def _dashboard(args: Namespace) -> None:
    """Print the dashboard's cards."""
    job = _build_job(args)
    marts = (
        read_copies(job.warehouse) if args.from_warehouse else job.lake.gold.read_all()
    )
    for name, card in cards.dashboard(marts).items():
        print(name)
        card.show(MAX_DISPLAY_ROWS, truncate=False)


def _sql(args: Namespace) -> None:
    """Run a Spark SQL statement on the silver views and gold tables."""
    lake = _build_job(args).lake
    offer_to_sql(stored_models(lake))
    _write_or_show(lake.spark.sql(args.statement), args)


def _import(args: Namespace) -> None:
    """Import a directory of historical run files into bronze."""
    import_run_files(_build_job(args).lake, _BRONZE_TABLES[args.table], args.folder)


def _compact(args: Namespace) -> None:
    """Compact a bronze table into a small number of files per run."""
    compact_by_run(build_session(), args.source, args.target)


def _query(args: Namespace) -> None:
    """Run a named query over a data directory."""
    query = get_named_queries()[args.name]
    if args.state_dir and "state_dir" not in inspect.signature(query).parameters:
        raise SettingsError(f"{args.name} keeps no state")
    state_kwargs = {"state_dir": args.state_dir} if args.state_dir else {}
    _write_or_show(query(build_session(), args.data_dir, **state_kwargs), args)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    settings = ArgumentParser(add_help=False)
    output = ArgumentParser(add_help=False)
    settings.add_argument("settings", help="a TOML file with paths and connections")
    output.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are printed",
    )

    parser = ArgumentParser(
        prog="hearthmart", description="Listing and indicator analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _STEP_SUMMARIES.get(name, handler.__doc__)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        return subparser

    daily = add_command("daily", _daily, settings)
    daily.add_argument(
        "--day",
        type=date.fromisoformat,
        help="whose delivery this is; otherwise the files tell",
    )
    daily.add_argument(
        "--stop-after",
        type=Step,
        choices=list(Step),
        help="leave the later steps to the next start",
    )
    for step in Step:
        add_command(step.value, _step, settings)
    add_command("test", _test, settings)
    add_command("validate", _validate, settings)
    add_command("audit", _audit, settings)
    add_command("replay", _replay, settings).add_argument("run_id")
    add_command("retract", _retract, settings, output)
    add_command("live", _live, settings, output).add_argument(
        "table", choices=LIVE_TABLES
    )
    add_command("sql", _sql, settings, output).add_argument("statement")

    dashboard = add_command("dashboard", _dashboard, settings)
    dashboard.add_argument(
        "--from-warehouse",
        action="store_true",
        help="read the marts' copies instead of the lake",
    )

    import_parser = add_command("import", _import, settings)
    import_parser.add_argument("table", choices=_BRONZE_TABLES)
    import_parser.add_argument("folder")

    compact = add_command("compact", _compact)
    compact.add_argument("source")
    compact.add_argument("target", help="receives the lots that it lacks")

    query = add_command("query", _query, output)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--state-dir", help="where a query that keeps tables or progress goes on from"
    )

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthmart").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return 1 if args.handler(args) is False else 0
    except SettingsError as error:
        parser.error(str(error))
