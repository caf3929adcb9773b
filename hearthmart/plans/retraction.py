"""Retract duplicate runs written to the lake by a retried topic drain."""

import logging

from pyspark.sql import DataFrame

from hearthmart.history.incremental import publish_marts, restart_totals
from hearthmart.history.runs import read_calendar
from hearthmart.marts.inputs import Bronze
from hearthmart.plans.rebuild import rebuild_marts
from hearthmart.quality.run_reports import replayed_runs
from hearthmart.sources import run_files
from hearthmart.sources.lake import Lake
from hearthmart.sources.tables import BRONZE_LISTINGS

log = logging.getLogger(__name__)

_REPORT_NAME = "retracted_runs"


def _find_same_day_replays(lake: Lake) -> DataFrame:
    runs = replayed_runs(
        lake.read(BRONZE_LISTINGS), read_calendar(lake.spark, lake.root)
    )
    original_run_expr = (
        "min(run_id) OVER (PARTITION BY left(run_id, 8), coalesce(replay_of, run_id))"
    )
    return runs.selectExpr("run_id", f"{original_run_expr} AS replay_of").filter(
        "run_id <> replay_of"
    )


def retract_replays(lake: Lake) -> DataFrame:
    """Soft-delete listing runs that exactly duplicate an earlier run from the same day, and refresh the marts.

    Identical runs on different days are kept, since the same file is resent when the market has not changed.
    No data files are modified. Each step is idempotent, so a retry completes an interrupted call.
    Returns the stored report of every `run_id` retracted so far, with its original run in `replay_of`.
    """
    replays = lake.retractions.union_with(
        _REPORT_NAME, _find_same_day_replays(lake)
    ).distinct()
    report = lake.retractions.publish({_REPORT_NAME: replays})[_REPORT_NAME]
    for run_id, original_run_id in report.collect():
        run_files.retract(lake.spark, BRONZE_LISTINGS.path(lake.root), run_id)
        log.warning("run %s is retracted: it repeats run %s", run_id, original_run_id)
    bronze = Bronze.read(lake.spark, lake.root)
    if lake.totals.is_empty():
        rebuild_marts(bronze, lake.gold)
    else:
        restart_totals(lake.totals, bronze)
        publish_marts(lake)
    return report
