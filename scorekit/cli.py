"""Run a job on a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorekit.plans import (
    classifiers,
    cleaning,
    comparison,
    decisions,
    encoding,
    evaluation,
    features,
    history_store,
    ingestion,
    profiles,
    scorecard,
    scoring,
    screening,
    stored_stages,
)
from scorekit.runtime.codegen import limit_generated_methods
from scorekit.streaming import jobs as streams

_JOB_MODULES = (
    ingestion,
    profiles,
    cleaning,
    encoding,
    features,
    history_store,
    screening,
    evaluation,
    classifiers,
    comparison,
    scoring,
    scorecard,
    stored_stages,
    decisions,
    streams,
)

# Maps each job parameter to its CLI flag and help text.
_OPTIONS = {
    "data_dir": ("--data", "the folder that holds the tables, as Parquet or CSV"),
    "model_dir": ("--model", "the output folder of the job that stored the model"),
    "store_dir": ("--store", "the folder of the feature store"),
    "schema": (
        "--schema",
        "the columns and their types, such as 'id bigint, note string'",
    ),
    "delivery": ("--delivery", "a name that identifies this delivery"),
    "table": ("--table", "the name of the table of delivered applicants"),
    "tokenizer_dir": ("--tokenizers", "the folder of tokenizer files"),
    "out_dir": ("--out", "the folder for the job's outputs"),
}


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_settings_arguments(parser: argparse.ArgumentParser, settings: Any) -> None:
    """Add a CLI option for each field of a settings dataclass, recursing into nested dataclasses."""
    group = parser.add_argument_group(type(settings).__name__, inspect.getdoc(settings))
    for name, value in vars(settings).items():
        if is_dataclass(value):
            _add_settings_arguments(parser, value)
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if isinstance(value, bool)
                else {"type": type(value)}
            )
            group.add_argument(
                f"--{name.replace('_', '-')}",
                default=value,
                help=f"default: {value}",
                **kwargs,
            )


def _settings_from_options(defaults: Any, options: Mapping[str, Any]) -> Any:
    overrides = {
        name: (
            _settings_from_options(value, options)
            if is_dataclass(value)
            else options[name]
        )
        for name, value in vars(defaults).items()
    }
    return replace(defaults, **overrides)


def get_job_arguments(options: Mapping[str, Any]) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed CLI options."""
    job_kwargs = {}
    for name, parameter in inspect.signature(options["job"]).parameters.items():
        if is_dataclass(parameter.default):
            job_kwargs[name] = _settings_from_options(parameter.default, options)
        elif options.get(name) is not None:
            job_kwargs[name] = options[name]
    return job_kwargs


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorekit", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                flag, help_text = _OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, dest=parameter.name, required=required, help=help_text
                )
            elif is_dataclass(parameter.default):
                _add_settings_arguments(subparser, parameter.default)
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="else print this many of them"
        )
    return parser


def _get_spark_session(app_name: str) -> SparkSession:
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    spark = builder.appName(app_name).getOrCreate()
    limit_generated_methods(spark)
    return spark


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, result_dir, n_preview_rows = (
        options[name] for name in ("job", "result", "show")
    )
    job_kwargs = get_job_arguments(options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scorekit").setLevel(logging.INFO)
    result_df = job(_get_spark_session(f"scorekit {job.__name__}"), **job_kwargs)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(n_preview_rows, truncate=60)
