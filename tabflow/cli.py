"""Continuous training on tabular data. Each command is one Spark application."""

from __future__ import annotations

import csv
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabflow.functions.network import OPTIMIZERS
from tabflow.functions.versions import version_stamp
from tabflow.operators.promotion import KO, OK
from tabflow.operators.search import BayesianSearch, RandomSearch
from tabflow.operators.training import TrainSettings
from tabflow.operators.tuning import QUICK_TUNING, TuningConfig
from tabflow.plans.deliveries import read_deliveries
from tabflow.plans.deployment import default_model
from tabflow.plans.reports import analysis_report, validation_report
from tabflow.plans.retraining import retrain_deliveries
from tabflow.plans.scoring import score_to_table
from tabflow.plans.training import train
from tabflow.plans.transform import transform
from tabflow.plans.uploads import uploads_to_examples
from tabflow.plans.validation import validate, validate_uploads
from tabflow.plans.workflow import StageContext, Stage, Workflow
from tabflow.queries import all_jobs
from tabflow.queries.preparation import prepare_export
from tabflow.queries.rentals import CODE_VERSION, RENTALS
from tabflow.session import create_session_builder
from tabflow.sources.csv_files import CsvDataset, Source, read_dataset, read_lines
from tabflow.sources.store import RunStore
from tabflow.sources.versioned import VersionedTable
from tabflow.spec import ENVIRONMENTS, TRAINING, FeatureSpec

_SEARCH_STRATEGIES = {"random": RandomSearch, "bayesian": BayesianSearch}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(
        SparkSession.getActiveSession() or create_session_builder().getOrCreate(), args
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a raw rental export into train, val and test CSV datasets."""
    prepare_export(spark, _build_source(args), args.output)


def _check_files(spark: SparkSession, args: Namespace) -> None:
    """Validate a directory of CSV files against a schema and save the results."""
    lines_df = read_lines(spark, args.data, args.environment)
    rules_df = spark.read.parquet(args.rules)
    _print_rows(
        validate_uploads(lines_df, rules_df, args.output, args.fail_on_anomalies)
    )


def _import_files(spark: SparkSession, args: Namespace) -> None:
    """Convert a directory of CSV files to standardized examples and quarantine invalid lines."""
    lines_df = uploads_to_examples(read_lines(spark, args.data), args.spec, args.output)
    _print_rows(lines_df.groupBy("split", "error").count().orderBy("error", "split"))


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate one delivery of training or serving data against the store's baseline."""
    anomalies_df = validate(
        RunStore(spark, args.store),
        _build_source(args),
        args.code_version,
        args.spec,
        args.data_version or version_stamp(),
        rules=spark.read.parquet(args.rules) if args.rules else None,
        fail_on_anomalies=args.fail_on_anomalies,
        environment=args.environment,
        time=args.time,
    )
    _print_rows(
        anomalies_df.select(
            "data_version", "baseline_version", "feature", "description"
        )
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Transform a dataset, then train or tune on it. Pass the data and model versions to resume a run."""
    store = RunStore(spark, args.store)
    data_version = args.data_version or version_stamp()
    model_version = args.model_version or version_stamp()
    if not args.data_version:
        transform(
            store, _build_source(args), args.code_version, args.spec, data_version
        )
    _print_json(data_version=data_version, model_version=model_version)
    _print_rows(
        train(
            store, args.code_version, [data_version], _build_tuning(args), model_version
        ).summary()
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Validate, transform, tune, analyze and deploy. Print the state needed to resume after each stage."""
    workflow = Workflow(
        _build_source(args),
        RunStore(spark, args.store),
        args.code_version,
        args.spec,
        _build_tuning(args),
        deployed_rivals_only=args.deployed_rivals_only,
        rules=spark.read.parquet(args.rules) if args.rules else None,
        fail_on_anomalies=args.fail_on_anomalies,
        intervals=args.intervals,
    )
    resume_context = StageContext(
        args.data_version, args.model_version, args.trial_id, args.deployment_flag
    )
    for stage, context in workflow.stages(args.start_stage, resume_context):
        _print_json(finished_stage=stage.value, **asdict(context))


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Run all stages for each unfinished delivery in a table with a data_version column."""
    store = RunStore(spark, args.store)
    deliveries_df = read_deliveries(spark, args.data)
    results_df = retrain_deliveries(
        store, deliveries_df, args.code_version, args.spec, _build_tuning(args)
    )
    display_cols = [
        "data_version",
        "rmse",
        "best_previous_rmse",
        "deployment_flag",
        "default_version",
    ]
    _print_rows(
        results_df.select(*display_cols).orderBy("data_version", ascending=False)
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report validation results for a data version, plus evaluation results if a model version is given."""
    report_args = RunStore(spark, args.store), args.code_version, args.data_version
    tables = validation_report(*report_args)
    if args.model_version:
        tables |= analysis_report(*report_args, args.model_version)
    for title, table in tables.items():
        if args.output:
            VersionedTable(spark, args.output, title, table.schema).replace(table)
        else:
            print(f"\n{title}")
            _print_rows(table)


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score raw rows with the store's default model."""
    model = default_model(RunStore(spark, args.store))
    if model is None:
        raise SystemExit(f"No model has been deployed in {args.store}.")
    df = read_dataset(spark, _build_source(args))
    _print_json(
        scored_rows=score_to_table(
            df, model, args.keep or df.columns, args.output
        ).count()
    )


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a directory of rental tables."""
    result_df = all_jobs()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _print_rows(result_df)


def _build_tuning(args: Namespace) -> TuningConfig:
    defaults = TrainSettings() if args.search == "none" else QUICK_TUNING.settings
    epochs = defaults.num_epochs if args.epochs is None else args.epochs
    settings = TrainSettings(
        *args.hidden_units,
        args.batch_size,
        epochs,
        args.learning_rate,
        args.optimizer,
        args.seed,
    )
    averaging_kwargs = {
        "shards": args.shards,
        "averagings_per_epoch": args.averagings_per_epoch,
    }
    if args.search == "none":
        return TuningConfig(settings, **averaging_kwargs)
    search = _SEARCH_STRATEGIES[args.search](trials=args.trials, seed=args.seed)
    return TuningConfig(
        settings, search, args.parallel_trials, early_stopping=True, **averaging_kwargs
    )


def _build_source(args: Namespace) -> Source:
    return CsvDataset(args.data, multi_line=True) if args.multi_line else args.data


def _print_rows(df: DataFrame) -> None:
    """Print all rows as untruncated TSV, fetching one partition at a time to the driver."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _print_json(**fields) -> None:
    print(json.dumps(fields), flush=True)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tabflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, data_help: str | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if data_help:
            subparser.add_argument("--data", required=True, help=data_help)
        subparser.set_defaults(command=handler)
        return subparser

    prepare_cmd = add_command(
        "prepare", _prepare, "the raw export, as Parquet or headed CSV"
    )
    predict_cmd = add_command(
        "predict", _predict, "rows with the model's features, as Parquet or headed CSV"
    )
    check_cmd = add_command("check-files", _check_files, "a folder of headed CSV files")
    import_cmd = add_command(
        "import-files", _import_files, "a folder of headed CSV files"
    )
    validate_cmd = add_command(
        "validate", _validate, "the delivery, as Parquet or headed CSV"
    )
    splits_help = "a Parquet table with a split column, or a folder of CSV splits"
    train_cmd = add_command("train", _train, splits_help)
    run_cmd = add_command("run", _run, splits_help)
    retrain_cmd = add_command(
        "retrain", _retrain, "a Parquet table with split and data_version columns"
    )
    report_cmd = add_command("report", _report)
    job_cmd = add_command("job", _job, "the folder that holds the tables")

    for cmd in (prepare_cmd, predict_cmd, check_cmd, import_cmd):
        cmd.add_argument("--output", required=True, help="the folder to write into")
    for cmd in (predict_cmd, validate_cmd, train_cmd, run_cmd, retrain_cmd, report_cmd):
        cmd.add_argument("--store", required=True, help="the folder of the run store")
    for cmd, default_search in (
        (train_cmd, "none"),
        (run_cmd, "random"),
        (retrain_cmd, "none"),
    ):
        _add_training_options(cmd, default_search)
    for cmd in (validate_cmd, train_cmd, run_cmd, retrain_cmd, report_cmd):
        cmd.add_argument("--code-version", default=CODE_VERSION)
    for cmd in (train_cmd, run_cmd, report_cmd):
        cmd.add_argument("--data-version", required=cmd is report_cmd)
        cmd.add_argument("--model-version")
    for cmd in (import_cmd, validate_cmd, train_cmd, run_cmd, retrain_cmd):
        cmd.add_argument(
            "--spec",
            type=_load_feature_spec,
            default=RENTALS,
            help="column roles, as a JSON file",
        )
    for cmd in (prepare_cmd, predict_cmd, validate_cmd, train_cmd, run_cmd):
        cmd.add_argument(
            "--multi-line",
            action="store_true",
            help="the data is CSV with line breaks in fields",
        )
    for cmd in (check_cmd, validate_cmd):
        cmd.add_argument("--environment", choices=ENVIRONMENTS, default=TRAINING)
    for cmd in (check_cmd, validate_cmd, run_cmd):
        cmd.add_argument(
            "--rules",
            required=cmd is check_cmd,
            help="a Parquet table of schema fields by feature",
        )
        cmd.add_argument("--fail-on-anomalies", action="store_true")

    predict_cmd.add_argument(
        "--keep", nargs="+", help="the columns to pass through; by default all"
    )
    validate_cmd.add_argument("--data-version")
    validate_cmd.add_argument(
        "--time",
        help="for serving data, the column that says which baseline was in force",
    )
    report_cmd.add_argument(
        "--output",
        help="a folder for one Parquet table per part; by default they are shown",
    )
    run_cmd.add_argument(
        "--start-stage", type=int, choices=[stage.value for stage in Stage], default=1
    )
    run_cmd.add_argument("--trial-id", type=int)
    run_cmd.add_argument("--deployment-flag", choices=[OK, KO])
    run_cmd.add_argument("--deployed-rivals-only", action="store_true")
    run_cmd.add_argument(
        "--intervals",
        action="store_true",
        help="store confidence intervals of the metrics",
    )
    job_cmd.add_argument(
        "name", choices=sorted(all_jobs()), metavar="NAME", help="one of %(choices)s"
    )
    job_cmd.add_argument(
        "--output", help="a new Parquet table for the result; by default it is shown"
    )
    return parser


def _load_feature_spec(path: str) -> FeatureSpec:
    return FeatureSpec.from_json(Path(path).read_text())


def _add_training_options(parser: ArgumentParser, default_search: str) -> None:
    defaults = TrainSettings()
    parser.add_argument(
        "--hidden-units", type=int, nargs=3, default=defaults.hidden_units
    )
    parser.add_argument("--batch-size", type=int, default=defaults.batch_size)
    parser.add_argument(
        "--epochs", type=int, help="by default 10, or 1 per trial of a search"
    )
    parser.add_argument("--learning-rate", type=float, default=defaults.learning_rate)
    parser.add_argument(
        "--optimizer", choices=sorted(OPTIMIZERS), default=defaults.optimizer
    )
    parser.add_argument("--seed", type=int, default=defaults.seed)
    parser.add_argument(
        "--shards", type=int, help="copies of the network that learn side by side"
    )
    parser.add_argument(
        "--averagings-per-epoch", type=int, help="how often those copies are averaged"
    )
    parser.add_argument(
        "--search", choices=["none", *_SEARCH_STRATEGIES], default=default_search
    )
    parser.add_argument("--trials", type=int, default=QUICK_TUNING.search.trials)
    parser.add_argument("--parallel-trials", type=int, default=QUICK_TUNING.parallel)
