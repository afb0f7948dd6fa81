"""The command line: merge sources, train, classify and serve.

Spark takes its master and all other settings from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from versewood.errors import VersewoodError
from versewood.jobs.classification import classify_table
from versewood.jobs.corpus import build_corpus
from versewood.jobs.training import prepare_model, train
from versewood.model.store import load_model
from versewood.operators.answers import KEY, classify_texts
from versewood.operators.corpus import require_columns
from versewood.settings import DEFAULT_SETTINGS, TEXT_COLUMN, Settings
from versewood.streaming import Sink
from versewood.streaming.serving import serve_request_lines

_TUNABLE_PARAMS = ("num_buckets", "num_trees", "max_depth", "seed")


def _build_settings(args: argparse.Namespace) -> Settings:
    hyperparams = {name: getattr(args, name) for name in _TUNABLE_PARAMS}
    return Settings(balance_labels=args.balance_labels, **hyperparams)


def _get_sources(args: argparse.Namespace) -> dict[str, str]:
    return {path: path for path in args.sources}


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CSV sources into a corpus."""
    build_corpus(spark, _get_sources(args), args.corpus)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a model."""
    train(
        spark,
        args.corpus,
        args.model,
        _build_settings(args),
        args.strict,
        args.infer_types,
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge and train, reusing what an earlier run has finished."""
    prepare_model(
        spark, _get_sources(args), args.corpus, args.model, _build_settings(args)
    )


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify the texts given here, printing one line of JSON for each."""
    results_df = classify_texts(spark, load_model(spark, args.model), args.texts)
    for row in sorted(results_df.collect()):
        print(json.dumps(row.asDict()))


def _classify_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify a Parquet table of request_id and lyrics."""
    requests_df = spark.read.parquet(args.requests)
    require_columns(args.requests, requests_df, [KEY, TEXT_COLUMN])
    classify_table(load_model(spark, args.model), requests_df, args.output)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the JSON lines of request_id and lyrics that arrive in a folder."""
    model = load_model(spark, args.model)
    sink = Sink.inside(args.output, args.interval)
    serve_request_lines(spark, model, args.requests, sink).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    sources, corpus, model, tuning, io_paths = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    sources.add_argument("sources", nargs="+", help="CSV files, or folders of them")
    corpus.add_argument("--corpus", required=True, help="path of the corpus")
    model.add_argument("--model", required=True, help="path of the model")
    for name in _TUNABLE_PARAMS:
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        tuning.add_argument(
            option, type=int, default=default, help="default: %(default)s"
        )
    tuning.add_argument(
        "--balance-labels", action="store_true", help="weigh all genres equally"
    )
    io_paths.add_argument("--requests", required=True, help="path of the requests")
    io_paths.add_argument("--output", required=True, help="path of the results")

    parser = argparse.ArgumentParser(prog="versewood", description=__doc__)
    parser.add_argument(
        "--work-dir", help="shared folder to use if spark.checkpoint.dir is unset"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=run.__doc__, parents=parents)
        subparser.set_defaults(run=run)
        return subparser

    add_command("merge", _merge, sources, corpus)
    train_parser = add_command("train", _train, corpus, model, tuning)
    train_parser.add_argument(
        "--strict", action="store_true", help="fail on unusable rows"
    )
    train_parser.add_argument(
        "--infer-types", action="store_true", help="infer the column types"
    )
    add_command("prepare", _prepare, sources, corpus, model, tuning)
    add_command("classify", _classify, model).add_argument(
        "texts", nargs="+", help="lyrics"
    )
    add_command("classify-table", _classify_table, model, io_paths)
    add_command("serve", _serve, model, io_paths).add_argument(
        "--interval",
        help="pause between batches, such as '5 seconds'; without it, end when done",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("versewood").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("versewood").getOrCreate()
    if args.work_dir:
        spark.sparkContext.setCheckpointDir(args.work_dir)
    try:
        args.run(spark, args)
    except VersewoodError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
