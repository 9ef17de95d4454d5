"""Command-line interface: `python -m topcut JOB --source FOLDER --target FOLDER`."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topcut.functions.scoring import Scoring
from topcut.ingest.rejects import RejectedInputError
from topcut.operators.keys import KeyViolation
from topcut.plans.registry import JOBS
from topcut.session import build_session
from topcut.sources.inputs import MissingColumns
from topcut.sources.warehouse import Warehouse
from topcut.streaming.runner import TriggerConfig
from topcut.tables import Table

# Results are sorted by any of these columns they contain before being printed.
RANK_COLUMNS = ("sort_position", "score_rank", "new_rank", "default_rank")


def scoring_file(path: str) -> Scoring:
    """Load scoring settings from a JSON file with any of `weights`, `points`, `swap_win_labels`."""
    try:
        return Scoring(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (AttributeError, OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# A job exposes an option only if it has a parameter of the same name.
JOB_OPTIONS = {
    "strict": {
        "action": "store_true",
        "help": "fail on a reject instead of quarantining it",
    },
    "scoring": {
        "type": scoring_file,
        "metavar": "FILE",
        "help": "scoring settings as JSON",
    },
    "events_url": {
        "metavar": "URL",
        "help": "address under which the site lists its events",
    },
    "from_year": {
        "type": int,
        "help": "first year to predict; earlier years are learned from",
    },
    "seed": {"type": int, "help": "seed of the random draws"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topcut", description="Tournament results on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    status_parser = subparsers.add_parser("status", help=inspect.getdoc(print_status))
    _add_folder_argument(status_parser, "target", "folder of the stored tables")
    return parser


def _add_folder_argument(
    parser: argparse.ArgumentParser, name: str, description: str, needed: bool = True
) -> None:
    env_var = f"TOPCUT_{name.upper()}"
    default = os.environ.get(env_var)
    help_text = f"{description} (or {env_var})"
    parser.add_argument(
        f"--{name}", default=default, required=needed and not default, help=help_text
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    _add_folder_argument(parser, "source", "folder of the input")
    _add_folder_argument(
        parser, "target", "folder of the stored tables", needed="target" in parameters
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    for name, kwargs in JOB_OPTIONS.items():
        if name in parameters:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(flag, default=argparse.SUPPRESS, **kwargs)
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, metavar="N", help="limit on a batch"
        )
        parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
        )


def print_status(warehouse: Warehouse) -> None:
    """Print each table's path, any pending work, and superseded folders that can be expired."""
    status = {
        "release": warehouse.release,
        "tables": warehouse.paths,
        "notes": warehouse.notes,
        "superseded": warehouse.superseded_folders(),
    }
    print(json.dumps(status, indent=2))


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job. If it writes no output itself, save its result under its name in `--target`."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(args.files_per_batch, args.every)
    result = job(spark, **job_kwargs)
    if args.target and "target" not in parameters:
        report_table = Table(args.job, dict(result.dtypes))
        result = Warehouse(spark, args.target).replace(report_table, result)
    if args.show:
        rank_cols = [name for name in RANK_COLUMNS if name in result.columns]
        (result.orderBy(rank_cols) if rank_cols else result).show(args.show)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topcut").setLevel(logging.INFO)
    spark = build_session(f"topcut {args.job}")
    try:
        if args.job == "status":
            print_status(Warehouse(spark, args.target))
        else:
            run_job(spark, args)
    except (KeyViolation, MissingColumns, RejectedInputError) as exc:
        print(f"{args.job} stopped: {exc}", file=sys.stderr)
        return 1
    return 0
