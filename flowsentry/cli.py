"""Command-line interface: ``python -m flowsentry JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from flowsentry import plans, streaming
from flowsentry.session import build_session

# Job parameters exposed as command-line options.
_CLI_OPTIONS = {
    "out_dir": {"help": "where the job writes; give the same folder again to resume"},
    "csv_dir": {"help": "a folder of CSV files to read instead of the table of lines"},
    "upload_dir": {
        "help": "the folder of files to score, for a job whose --csv-dir holds captures"
    },
    "quoted": {
        "action": "store_true",
        "help": "names and cells may stand in double quotes",
    },
    "model_dir": {
        "help": "a published bundle to use instead of the models in DATA_DIR"
    },
    "cuts_dir": {
        "help": "the folder 'cuts' that recalibrate_detector_cuts wrote, to use instead of the bundle's"
    },
    "budget_pct": {
        "type": float,
        "help": "the false-alarm budget whose cut marks anomalies",
    },
    "strict": {
        "action": "store_true",
        "help": "fail if a repeated column is no true copy",
    },
}
_MAX_DISPLAY_ROWS = 40

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions whose first parameters are (spark, data_dir), keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_job
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_flow_jobs() -> Jobs:
    """Return the batch and streaming jobs for network flows."""
    module_infos = (
        info
        for pkg in (plans, streaming)
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return discover_jobs(*(importlib.import_module(info.name) for info in module_infos))


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowsentry", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (available or get_flow_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            metavar="DATA_DIR",
            nargs="?",
            default=".",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--result",
            help="write the returned table to this new Parquet folder, not the screen",
        )
        for option in inspect.signature(job).parameters:
            if option in _CLI_OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_CLI_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    args = vars(build_parser(available).parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsentry").setLevel(logging.INFO)
    result_df = job(build_session(), **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
