"""Command-line interface: ``python -m windowaudit audit | live | publish | recount | run | list``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from windowaudit import plans
from windowaudit.plans.dumps import recount_folder
from windowaudit.plans.profiles import run_audit, run_live_audit, run_publisher
from windowaudit.rules import AuditRules
from windowaudit.session import build_session
from windowaudit.sources.generator import Pace
from windowaudit.storage import new_job_dir
from windowaudit.streaming.job import RunOptions

log = logging.getLogger("windowaudit")

_RULE_OPTIONS = ("window_ms", "delay_ms", "expected")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on job failure, 2 on invalid arguments or settings."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_table_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.handle(spark, args).show(args.show, truncate=False)
    except PySparkException as exc:
        print(f"failed: {str(exc).splitlines()[0]}", file=sys.stderr)
        return 1
    except ValueError as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return 2
    return 0


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``windowaudit.plans`` that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and job.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = job
    return dict(sorted(jobs.items()))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_dir = _job_dir(spark, args)
    schedule = Pace(args.slices)
    job = run_audit(
        spark,
        args.settings,
        args.data_dir,
        job_dir,
        args.mode or "report",
        args.trigger_ms,
        schedule,
    )
    return job.read("report").orderBy("window_start_ms")


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_dir = _job_dir(spark, args)
    mode = args.mode or "report"
    windows_df = run_live_audit(
        spark, args.settings, args.data_dir, job_dir, mode, args.trigger_ms
    )
    return windows_df.orderBy("window_start_ms")


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = run_publisher(
        spark,
        args.settings,
        args.data_dir,
        _job_dir(spark, args),
        args.trigger_ms,
        Pace(args.slices),
    )
    return job.meter.totals()


def _recount(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_df = recount_folder(
        spark, args.dump_dir, _job_dir(spark, args), mode=args.mode or "report"
    )
    return report_df.orderBy("user_id", "bucket")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_table_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    rule_overrides = {
        name: getattr(args, name)
        for name in _RULE_OPTIONS
        if getattr(args, name) is not None
    }
    job_kwargs = {
        "job_dir": _job_dir(spark, args) if "job_dir" in job_params else args.job_dir,
        "rules": AuditRules(**rule_overrides) if rule_overrides else None,
        "options": None if args.trigger_ms is None else RunOptions(args.trigger_ms),
        "mode": args.mode,
    }
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if unsupported_args := job_kwargs.keys() - job_params.keys():
        raise ValueError(
            f"{args.job} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if not args.save:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _job_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    job_dir = args.job_dir or new_job_dir(spark, getattr(args, "job", args.command))
    log.info("outputs and checkpoints go to %s", job_dir)
    return job_dir


def _build_parser() -> argparse.ArgumentParser:
    common_opts = argparse.ArgumentParser(add_help=False)
    common_opts.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    common_opts.add_argument(
        "--job-dir",
        help="folder for outputs and checkpoints; give the same one again to resume",
    )
    common_opts.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    mode_opts = argparse.ArgumentParser(add_help=False)
    mode_opts.add_argument(
        "--mode",
        choices=["report", "fail"],
        help="report faults (default), or stop at the first",
    )
    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--trigger-ms", type=int, help="keep running, with a batch this often"
    )
    config_opts = argparse.ArgumentParser(
        add_help=False, parents=[common_opts, stream_opts]
    )
    config_opts.add_argument("settings", help="settings file")
    config_opts.add_argument(
        "--data-dir", help="folder of feed tables to take the keys and the input from"
    )
    generator_opts = argparse.ArgumentParser(add_help=False, parents=[config_opts])
    generator_opts.add_argument(
        "--slices", type=int, help="stop generating after this many time slices"
    )

    parser = argparse.ArgumentParser(
        prog="windowaudit", description="Completeness audits of keyed event feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    audit = subparsers.add_parser(
        "audit", parents=[generator_opts, mode_opts], help="run the streaming audit"
    )
    audit.set_defaults(handle=_audit)
    live = subparsers.add_parser(
        "live",
        parents=[config_opts, mode_opts],
        help="audit a topic and keep its late rows",
    )
    live.set_defaults(handle=_live)
    publish = subparsers.add_parser(
        "publish", parents=[generator_opts], help="fill a topic with generated events"
    )
    publish.set_defaults(handle=_publish)
    recount = subparsers.add_parser(
        "recount",
        parents=[common_opts, mode_opts],
        help="recount a folder of JSON lines",
    )
    recount.add_argument("dump_dir")
    recount.set_defaults(handle=_recount)
    run = subparsers.add_parser(
        "run",
        parents=[common_opts, mode_opts, stream_opts],
        help="run a job over the feed tables",
    )
    run.add_argument(
        "job",
        choices=discover_table_jobs(),
        metavar="job",
        help="one of the jobs that 'list' shows",
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    for name in _RULE_OPTIONS:
        run.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            help=f"default: {getattr(AuditRules, name)}",
        )
    run.set_defaults(handle=_run)
    subparsers.add_parser("list", help="list the jobs over the feed tables")
    return parser
