"""Run a corpus job on a folder of tables, or train a model on one folder and apply it to another."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from terrafold.llm import models, queries
from terrafold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.action(
        SparkSession.getActiveSession() or build_session(f"terrafold {args.command}"),
        args,
    )


def _build_parser() -> ArgumentParser:
    """Build a parser with a subcommand for each public function in `queries`, plus `train` and `predict`."""
    parser = ArgumentParser("python -m terrafold.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="JOB")

    def add(
        name: str,
        summary: str,
        action: Callable,
        output: str = "a new folder for the result",
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--input", required=True, help="the folder of tables")
        subparser.add_argument("--output", required=True, help=output)
        subparser.set_defaults(action=action)
        return subparser

    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            add(name, job.__doc__, _run_job).set_defaults(job=job)
    train_parser = add(
        "train",
        "Fit a model and save it for later batches.",
        _train,
        "a new file for the model",
    )
    train_parser.add_argument("learner", choices=list(models.LEARNERS))
    predict_parser = add(
        "predict", "Apply a saved model to every document or page.", _predict
    )
    predict_parser.add_argument(
        "--model", required=True, help="a file that train wrote"
    )
    return parser


def _run_job(spark: SparkSession, args: Namespace) -> None:
    args.job(spark, args.input).write.parquet(args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    models.save_model(spark, models.train(spark, args.input, args.learner), args.output)


def _predict(spark: SparkSession, args: Namespace) -> None:
    models.predict(
        spark, args.input, models.load_model(spark, args.model)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
