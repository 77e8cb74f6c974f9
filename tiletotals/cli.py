"""The command line: `estimate`, `exact` and `publish`, and one command for every other job."""

import argparse
import inspect
import logging
import secrets
import typing
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.totals import format_total, run_status
from tiletotals.jobs import JOBS
from tiletotals.operators.codec import ROAD_TILE_FORMAT, TileFormat
from tiletotals.operators.sampling import check_rate
from tiletotals.operators.totals import aggregate_sample
from tiletotals.plans.publishing import publish_road_length_km
from tiletotals.plans.road_length import (
    estimate_from_files,
    estimate_road_length,
    estimate_with_evidence,
    exact_road_length,
)
from tiletotals.runs import (
    Outcome,
    RunFailed,
    log,
    report,
    run_estimate,
    run_exact,
    run_publish,
)
from tiletotals.session import build_session
from tiletotals.sources.commits import CommitConflict
from tiletotals.streaming.runner import AVAILABLE_NOW, Pace

Job = Callable[..., DataFrame]

# From Python these default to scratch space. From a shell, nobody would find the output there.
PERSISTENT_OUTPUT_PARAMS = ("output", "store", "model")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Options are checked before Spark starts."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(spark or build_session(f"tiletotals {options.command}"), options)
    except (RunFailed, CommitConflict, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _estimate(spark: SparkSession, options: argparse.Namespace) -> None:
    log.info("Drawing tiles at rate %g with seed %d", options.rate, options.seed)
    log.info("Output catalog, to which an estimate writes nothing: %s", options.output)
    arguments = _get_job_arguments(estimate_road_length, options)
    if not options.evidence:
        run_estimate(spark, **arguments)
        return
    n_tiles, drawn, *result = estimate_with_evidence(spark, **arguments).first()
    log.info("Drawn from %d tiles: %s", n_tiles, drawn)
    report("Estimated road length", Outcome(len(drawn), *result))


def _exact(spark: SparkSession, options: argparse.Namespace) -> None:
    run_exact(spark, **_get_job_arguments(exact_road_length, options))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    run_publish(spark, **_get_job_arguments(publish_road_length_km, options))


def _estimate_from_files(spark: SparkSession, options: argparse.Namespace) -> None:
    drawn = _table(estimate_from_files, spark, options)
    total = aggregate_sample(drawn, F.max("estimate_m").alias("total_m"))
    status = run_status(F.col("n_draws"), F.col("n_bad"))
    outcome = total.select(
        "n_draws", status, "total_m", format_total(F.col("total_m"))
    ).first()
    report("Estimated road length", Outcome(*outcome))


def _table(job: Job, spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = job(spark, **_get_job_arguments(job, options))
    if options.save:
        result.write.parquet(options.save)
        log.info("Saved the result to %s", options.save)
    else:
        result.show(truncate=40)
    return result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiletotals",
        description="Totals over a tiled, versioned map catalog.",
        epilog="Write @FILE to take options from a file, one to a line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(
        name: str, job: Job, run: Callable, *required: str
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(job)
        summary = about.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=about)
        command.set_defaults(run=run)
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter, parameter.name in required)
        return command

    estimate = add("estimate", estimate_road_length, _estimate)
    estimate.add_argument(
        "--output", help="the run's output catalog, which is only logged"
    )
    estimate.add_argument(
        "--evidence", action="store_true", help="also log the drawn tile ids"
    )
    estimate.set_defaults(seed=secrets.randbits(63))
    add("exact", exact_road_length, _exact)
    add("publish", publish_road_length_km, _publish, "output")
    tables = {job: partial(_table, job) for job in JOBS}
    for job, run in {estimate_from_files: _estimate_from_files, **tables}.items():
        command = add(
            job.__name__.replace("_", "-"), job, run, *PERSISTENT_OUTPUT_PARAMS
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, required: bool
) -> None:
    """Offer a job's parameter as an option of the same name, type and default."""
    kind = parameter.annotation
    if kind is Pace:
        command.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        command.add_argument(
            "--interval", help="keep running, with a batch every so often"
        )
    elif kind is TileFormat:
        command.add_argument(
            "--descriptor-set", type=Path, help="from protoc --descriptor_set_out"
        )
        command.add_argument(
            "--message", default=ROAD_TILE_FORMAT.message_name, help="the tile's type"
        )
        command.add_argument(
            "--list-field", default=ROAD_TILE_FORMAT.list_field, help="its segments"
        )
        command.add_argument(
            "--length-field", default=ROAD_TILE_FORMAT.length_field, help="their metres"
        )
    elif kind is bool:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", action="store_true"
        )
    else:
        required = required or parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                _rate if parameter.name == "rate" else (*typing.get_args(kind), kind)[0]
            ),
            nargs="+" if typing.get_origin(kind) is Sequence else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def _get_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, object]:
    def value_of(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Pace:
            return Pace(options.files_per_batch, options.interval)
        if parameter.annotation is TileFormat:
            file = options.descriptor_set
            described = file.read_bytes() if file else ROAD_TILE_FORMAT.descriptor_set
            return TileFormat(
                described, options.message, options.list_field, options.length_field
            )
        return getattr(options, parameter.name)

    return {
        parameter.name: value_of(parameter) for parameter in _get_job_parameters(job)
    }


def _rate(text: str) -> float:
    try:
        return check_rate(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
