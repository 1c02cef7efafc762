"""Run any job from the command line: `python -m riskloom JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.plans.workspace import Options
from riskloom.session import build_session
from riskloom.settings import Settings
from riskloom.sources.files import SPLIT_CSV_CONF
from riskloom.sources.tables import TablePaths

Job = Callable[..., DataFrame]

_PATH_OPTIONS = {
    "output_dir": "folder for what the job writes",
    "feature_dir": "a stored feature table to use instead of building one",
    "model_dir": "saved models; by default those in the output folder",
    "feature_files": "folder of CSV files with ready features",
    "payment_file": "CSV or Parquet file or folder of raw payments",
    "baseline_dir": "saved baselines of the training period",
    "tokenizer_file": "definition of a tokenizer, as JSON",
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the functions in `modules` whose first parameters are `(spark, data_dir)`, keyed by name."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    registry = {
        name: job
        for name, job in functions
        if [*inspect.signature(job).parameters][:2] == ["spark", "data_dir"]
    }
    return dict(sorted(registry.items()))


def jobs() -> dict[str, Job]:
    """Return the jobs in `riskloom.plans`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(*(importlib.import_module(module.name) for module in modules))


def build_parser(
    registry: Mapping[str, Job] | None = None, program: str = __package__
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options for its paths, settings and simple parameters."""
    parser = argparse.ArgumentParser(
        prog=program,
        description=importlib.import_module(program).__doc__.splitlines()[0],
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (registry or jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        if registry is None:
            command.add_argument(
                "--table",
                nargs=2,
                metavar=("NAME", "PATH"),
                action="append",
                help="a table's path",
            )
            command.add_argument(
                "--split-csv",
                action="store_true",
                help="CSV input has no line breaks inside fields",
            )
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    if "options" in defaults:
        defaults |= dict.fromkeys(Options.__annotations__)
    for name, default in defaults.items():
        option = f"--{name.replace('_', '-')}"
        if name in _PATH_OPTIONS:
            command.add_argument(option, metavar="PATH", help=_PATH_OPTIONS[name])
        elif name == "settings":
            command.add_argument(
                option,
                metavar="FILE",
                type=Settings.from_file,
                help="TOML or JSON settings",
            )
        elif name == "fit_missing":
            command.add_argument(
                option,
                action="store_true",
                default=False,
                help="fit what has not been saved yet",
            )
        elif default is False:
            command.add_argument(option, action="store_true")
        elif isinstance(default, Mapping):
            command.add_argument(
                option, metavar="JSON", type=json.loads, help=f"default: {default}"
            )
        elif default == ():
            command.add_argument(option, metavar="NAME", nargs="+")
        elif isinstance(default, int | float | str | date):
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            command.add_argument(option, type=parse, help=f"default: {default}")


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse `argv` and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    data_dir = options.pop("data_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    if "table" in options:
        data_dir = TablePaths(dict(options.pop("table")), data_dir)
    conf = {SPLIT_CSV_CONF: "true"} if options.pop("split_csv", False) else {}
    result_df = job(
        build_session(f"riskloom {job.__name__}", conf=conf), data_dir, **options
    )
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=40)
