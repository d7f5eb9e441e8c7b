"""Command-line interface. See ``python -m crashcast --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashcast import plans, streaming
from crashcast.errors import ModelError
from crashcast.models.deployed import load_severity_model
from crashcast.models.severity import SeverityModel
from crashcast.operators.features import FEATURE_SETS
from crashcast.operators.training_data import DataSettings
from crashcast.plans.durations import estimate_durations
from crashcast.plans.ensemble import EnsembleSettings, train_ensemble
from crashcast.plans.ingest import clean_headers
from crashcast.plans.recommendations import predict_ratings
from crashcast.plans.reports import score_narratives
from crashcast.plans.scoring import score_files, score_table
from crashcast.plans.training import train_basic, train_from_csv, train_from_exports
from crashcast.session import build_session
from crashcast.sources.accidents import holds_csv, read_accidents
from crashcast.sources.csv_files import normalize_headers, read_csv_text, write_csv
from crashcast.sources.request_files import read_json_files
from crashcast.sources.store import save_table
from crashcast.sources.tables import read_parquet

# The inference function that "apply" uses for each kind of saved model.
_APPLICATIONS = {
    "durations": estimate_durations,
    "narratives": score_narratives,
    "ratings": predict_ratings,
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a directory of tables and save its output as the table "result"."""
    job = get_jobs()[args.job]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    return save_table(job(spark, args.input, **options), f"{args.output}/result")


def _clean_headers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy CSV files with headers, or a table of export lines, normalizing the column names."""
    if not holds_csv(spark, args.input):
        return clean_headers(read_parquet(spark, args.input), args.output)
    normalized_df = normalize_headers(read_csv_text(spark, args.input))
    write_csv(normalized_df, f"{args.output}/cleaned")
    return normalized_df


def _data_settings(args: argparse.Namespace) -> DataSettings:
    return DataSettings(
        args.test_share, args.validation_share, args.presence_share, args.own_classes
    )


def _train_basic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the basic network on accident data in Parquet or CSV with a header."""
    return train_basic(
        read_accidents(spark, args.input),
        args.output,
        data_settings=_data_settings(args),
    )


def _train_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the basic network on any CSV with a header, inferring the schema."""
    return train_from_csv(spark, args.input, args.output, _data_settings(args))


def _train_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the basic network on a table of raw export lines."""
    return train_from_exports(
        read_parquet(spark, args.input), args.output, data_settings=_data_settings(args)
    )


def _train_ensemble(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the ensemble on accident data in Parquet or CSV with a header."""
    settings = EnsembleSettings(data=_data_settings(args))
    return train_ensemble(
        spark, lambda: read_accidents(spark, args.input), args.output, settings
    )


def _load_severity_model(
    spark: SparkSession, args: argparse.Namespace
) -> SeverityModel:
    if _is_parquet_path(args.model):
        return load_severity_model(
            read_parquet(spark, args.model), FEATURE_SETS[args.name]
        )
    return SeverityModel.load(spark, args.model)


def _score_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a Parquet table with any subset of a model's features and save the table "predictions"."""
    model = _load_severity_model(spark, args)
    input_df = read_parquet(spark, args.input)
    predictions_df = score_table(model, input_df, args.key, args.output, args.missing)
    return save_table(predictions_df, f"{args.output}/predictions")


def _apply(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a saved duration, narrative or rating model to a Parquet table and save the table "predictions"."""
    predictions_df = _APPLICATIONS[args.kind](
        read_parquet(spark, args.input), args.model
    )
    return save_table(predictions_df, f"{args.output}/predictions")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score JSON request files, or a table of them, and write the results as JSON."""
    model = _load_severity_model(spark, args)
    files_df = (
        read_parquet(spark, args.input)
        if _is_parquet_path(args.input)
        else read_json_files(spark, args.input)
    )
    return score_files(
        model,
        files_df,
        args.output,
        fields=model.request_fields,
        missing=args.missing,
        first_only=args.first_only,
    )


def _add_data_options(subparser: argparse.ArgumentParser) -> None:
    shares = {
        "test": "of all rows",
        "validation": "of the other rows",
        "presence": "of its values that a row needs",
    }
    for name, description in shares.items():
        default = getattr(DataSettings, f"{name}_share")
        subparser.add_argument(
            f"--{name}-share",
            type=float,
            default=default,
            help=f"the share {description}",
        )
    subparser.add_argument(
        "--own-classes",
        action="store_true",
        help="take every severity that occurs as a class",
    )


def _add_model_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--model",
        required=True,
        help="a training job's model folder, or saved_models.parquet",
    )
    subparser.add_argument(
        "--name",
        choices=FEATURE_SETS,
        default="robust",
        help="the model to take from a table",
    )
    subparser.add_argument(
        "--missing",
        choices=("zero", "mean"),
        default="zero",
        help="what an absent number becomes",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crashcast", description="Predict the severity of road accidents on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults.conf",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' knows.")

    trainers = (_train_basic, _train_csv, _train_exports, _train_ensemble)
    scorers = (_score, _score_table)
    for handler in (_run, _clean_headers, *trainers, *scorers, _apply):
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if handler is _run:
            subparser.add_argument(
                "job",
                choices=sorted(get_jobs()),
                metavar="job",
                help="a name from 'list'",
            )
        subparser.add_argument("input", help="where to read")
        subparser.add_argument("output", help="the folder to write to")
        if handler in trainers:
            _add_data_options(subparser)
        if handler in scorers:
            _add_model_options(subparser)

    score_parser, table_parser, apply_parser = (
        subparsers.choices[name] for name in ("score", "score-table", "apply")
    )
    score_parser.add_argument(
        "--first-only",
        action="store_true",
        help="score only the first request of each file",
    )
    table_parser.add_argument(
        "--key", nargs="+", default=["id"], help="the columns that tell the rows apart"
    )
    apply_parser.add_argument(
        "--kind", choices=_APPLICATIONS, required=True, help="what the model predicts"
    )
    apply_parser.add_argument(
        "--model", required=True, help="the model folder of the job that trained it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashcast").setLevel(logging.INFO)
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        ).show()
    except ModelError as error:
        raise SystemExit(f"crashcast: {error}") from error
