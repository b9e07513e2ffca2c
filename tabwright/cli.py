"""Command-line interface: ``python -m tabwright COMMAND ...``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright.plans import (
    backtests,
    deliveries,
    experiments,
    features,
    loading,
    reports,
    submissions,
    training,
)
from tabwright.plans.settings import DEFAULTS
from tabwright.runtime import start_session
from tabwright.sources.csv_files import read_csv
from tabwright.sources.folders import VersionedFolder


def run_import(spark: SparkSession, args: Namespace) -> str:
    """Import a directory's train.csv and test.csv as the input tables."""
    paths_by_table = {
        "games_train": f"{args.csv_dir}/train.csv",
        "games_test": f"{args.csv_dir}/test.csv",
        "feature_ranking": args.ranking,
        "title_fixes": args.fixes,
    }
    provided_paths = {name: path for name, path in paths_by_table.items() if path}
    loading.import_csv_inputs(spark, provided_paths, args.data_dir, args.multi_line)
    return args.data_dir


def run_load(spark: SparkSession, args: Namespace) -> str:
    """Validate every train.csv and test.csv under a directory; union valid records and quarantine the rest."""
    loading.load_game_folder(spark, args.csv_dir, args.output_dir)
    return _get_current_version_path(spark, args.output_dir)


def run_features(spark: SparkSession, args: Namespace) -> str:
    """Build and save the full feature table."""
    checkpoint_dir = f"{args.output_dir}/features"
    features.saved_features(
        spark, args.data_dir, checkpoint_dir, DEFAULTS.overridden(args.settings)
    )
    return _get_current_version_path(spark, checkpoint_dir)


def run_train(spark: SparkSession, args: Namespace) -> str:
    """Build or reuse the features, cross-validate, and write predictions and importances."""
    training.train_and_predict(
        spark, args.data_dir, args.output_dir, DEFAULTS.overridden(args.settings)
    )
    return _get_current_version_path(spark, f"{args.output_dir}/runs")


def run_fit(spark: SparkSession, args: Namespace) -> str:
    """Train fold models on the base game columns and save them for scoring."""
    train_df = experiments.read_train(spark, args.data_dir)
    experiments.SalesModel.train_and_save(
        train_df, args.model_dir, DEFAULTS.overridden(args.settings)
    )
    return _get_current_version_path(spark, args.model_dir)


def run_score(spark: SparkSession, args: Namespace) -> str:
    """Score the test games with saved models, without retraining."""
    experiments.score_games(spark, args.data_dir, args.model_dir, args.output_dir)
    return _get_current_version_path(spark, args.output_dir)


def run_backtest(spark: SparkSession, args: Namespace) -> str:
    """Backtest each console era by training on earlier eras, and record the metrics."""
    backtests.backtest_by_era(
        spark, args.data_dir, args.output_dir, DEFAULTS.overridden(args.settings)
    )
    return _get_current_version_path(spark, args.output_dir)


def run_fit_full(spark: SparkSession, args: Namespace) -> str:
    """Fit the ranked features and the fold models on the training games, and save them together."""
    deliveries.fit_full_model(
        spark, args.data_dir, args.model_dir, DEFAULTS.overridden(args.settings)
    )
    return _get_current_version_path(spark, args.model_dir)


def run_score_files(spark: SparkSession, args: Namespace) -> str:
    """Score every train.csv and test.csv under a directory with the model saved by fit-full."""
    deliveries.score_folder(spark, args.csv_dir, args.model_dir, args.output_dir)
    return _get_current_version_path(spark, args.output_dir)


def run_blend(spark: SparkSession, args: Namespace) -> str:
    """Blend prediction files using a simple average or a weighted sum."""
    if args.weights:
        submissions.blend_files_weighted(
            spark, args.files, args.weights, args.output_dir
        )
    else:
        submissions.blend_files(spark, args.files, args.output_dir)
    return _get_current_version_path(spark, args.output_dir)


def run_compare(spark: SparkSession, args: Namespace) -> str:
    """Compare any pair of train and test tables in CSV or Parquet format."""
    train_df, test_df = (
        (
            read_csv(spark, path, args.multi_line)
            if path.endswith(".csv")
            else spark.read.parquet(path)
        )
        for path in (args.train, args.test)
    )
    return reports.write_comparison(
        train_df, test_df, args.target, args.skip, args.output_dir
    ).path


def build_parser() -> ArgumentParser:
    """Build the argument parser; each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="tabwright", description="Each command prints the folder that it wrote."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    import_parser = add_command("import", run_import, "csv_dir", "data_dir")
    import_parser.add_argument(
        "--ranking", help="an importance file with the columns feature, importance"
    )
    import_parser.add_argument(
        "--fixes", help="known bad records, with the columns name, fix"
    )

    add_command("load", run_load, "csv_dir", "output_dir")

    for command_parser in (
        add_command("features", run_features, "data_dir", "output_dir"),
        add_command("train", run_train, "data_dir", "output_dir"),
        add_command("fit", run_fit, "data_dir", "model_dir"),
        add_command("fit-full", run_fit_full, "data_dir", "model_dir"),
        add_command("backtest", run_backtest, "data_dir", "output_dir"),
    ):
        command_parser.add_argument(
            "settings", nargs="*", metavar="NAME=VALUE", help="such as folds=7 rate=0.1"
        )

    add_command("score", run_score, "data_dir", "model_dir", "output_dir")
    add_command("score-files", run_score_files, "csv_dir", "model_dir", "output_dir")

    blend_parser = add_command("blend", run_blend, "output_dir")
    blend_parser.add_argument(
        "files", nargs="+", help="prediction files; without weights also patterns"
    )
    blend_parser.add_argument(
        "--weights", nargs="+", type=float, help="one for each file"
    )

    compare_parser = add_command("compare", run_compare, "train", "test", "output_dir")
    compare_parser.add_argument("--target", required=True)
    compare_parser.add_argument(
        "--skip", nargs="*", default=[], help="columns to leave out"
    )

    for csv_command_parser in (import_parser, compare_parser):
        csv_command_parser.add_argument(
            "--multi-line", action="store_true", help="allow line breaks inside quotes"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output directory."""
    args = build_parser().parse_args(argv)
    print(args.run(start_session(), args))


def _get_current_version_path(spark: SparkSession, path: str) -> str:
    return VersionedFolder(spark, path).current().path
