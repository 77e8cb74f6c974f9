"""Runners for the three main jobs. Each logs its report on success and raises on failure.

Each runner takes the same arguments as the job it wraps.
"""

import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tiletotals.operators.codec import ROAD_TILE_FORMAT, TileFormat
from tiletotals.plans.publishing import total_and_publish
from tiletotals.plans.road_length import estimate_road_length, exact_road_length
from tiletotals.settings import ROAD_LAYER, SAMPLE_RATE, SEED, VERSION
from tiletotals.sources.commits import CommitLog
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import new_scratch_path

OUTCOMES_SCHEMA = "version bigint, job string, n_draws bigint, status string, total_m double, report string"

log = logging.getLogger("tiletotals")


class Outcome(NamedTuple):
    """The result of a run. `total_m` and `report` are None unless `status` is 'ok'."""

    n_draws: int
    status: str
    total_m: float | None
    report: str | None


class RunFailed(RuntimeError):
    """Raised when a job completes without producing a total."""

    def __init__(self, message: str, outcome: Outcome):
        super().__init__(f"{message}: the run ended with status '{outcome.status}'")
        self.outcome = outcome


def run_estimate(spark: SparkSession, catalog: str, **options: Any) -> Outcome:
    """Run `estimate_road_length`."""
    outcome = Outcome(*estimate_road_length(spark, catalog, **options).first())
    return report("Estimated road length", outcome)


def run_exact(spark: SparkSession, catalog: str, **options: Any) -> Outcome:
    """Run `exact_road_length`."""
    total = exact_road_length(spark, catalog, **options).first()
    return report(
        "Road length", Outcome(total.n_tiles, total.status, total.total_m, total.report)
    )


def run_publish(spark: SparkSession, catalog: str, **options: Any) -> Outcome:
    """Run `publish_road_length_km`. The report is the published text, read back from the output."""
    total, published = total_and_publish(spark, catalog, **options)
    if total.status != "ok":
        raise RunFailed(
            "nothing was published", Outcome(total.n_tiles, total.status, None, None)
        )
    version, text = published.select("version", "value").first()
    log.info("Published %s km as version %d", text, version)
    return Outcome(total.n_tiles, total.status, total.total_m, text)


def report(title: str, outcome: Outcome) -> Outcome:
    """Log and return a successful outcome, or raise `RunFailed` if its status is not 'ok'."""
    if outcome.status != "ok":
        raise RunFailed("there is no total", outcome)
    log.info("%s: %s, from %d draws", title, outcome.report, outcome.n_draws)
    return outcome


def run_main_jobs(
    spark: SparkSession,
    catalog: str,
    output: str | None = None,
    layer: str = ROAD_LAYER,
    versions: Sequence[int] = (VERSION,),
    rate: float = SAMPLE_RATE,
    seed: int = SEED,
    tile_format: TileFormat = ROAD_TILE_FORMAT,
    store: str | None = None,
) -> DataFrame:
    """Run the estimate, exact and publish jobs for each version, continuing after failed runs.

    Returns one row per `version` and `job`, with the fields of its `Outcome`.
    """
    output = output or new_scratch_path(spark, "published")
    rows = []
    for version in sorted(set(versions)):
        common_options = {
            "layer": layer,
            "version": version,
            "tile_format": tile_format,
            "store": store,
        }
        base_version = CommitLog(spark, output).next_number() - 1
        for job_name, run_job, job_options in [
            ("estimate", run_estimate, {"rate": rate, "seed": seed}),
            ("exact", run_exact, {}),
            ("publish", run_publish, {"output": output, "base_version": base_version}),
        ]:
            try:
                outcome = run_job(spark, catalog, **common_options, **job_options)
            except RunFailed as exc:
                log.error("%s of version %d: %s", job_name, version, exc)
                outcome = exc.outcome
            rows.append((version, job_name, *outcome))
    return literal_table(spark, rows, OUTCOMES_SCHEMA)
