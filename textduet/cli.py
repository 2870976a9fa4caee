"""CLI for end-to-end jobs, model training and scoring, ingestion, streaming and named queries."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from textduet.plans import calibration, duplicates, entailment, inference
from textduet.queries.catalog import get_queries
from textduet.session import get_session
from textduet.sources.inputs import FORMATS
from textduet.sources.loader import InferenceFileLoader
from textduet.sources.tables import SCHEMAS
from textduet.sources.versions import VersionedFolder
from textduet.streaming import pairs, scores
from textduet.streaming.arrivals import read_parquet_stream

_JOBS = {
    "duplicates": duplicates.train_and_predict,
    "inference": inference.train_and_predict,
    "entailment": entailment.train_and_evaluate,
}
_TRAINERS = {"duplicates": duplicates.train_model, "inference": inference.train_model}
# Maps each streaming job to its function and the standard table that defines its input schema.
_STREAMS = {
    "pair-features": (pairs.append_pair_features, "question_train"),
    "document-frequencies": (pairs.update_document_frequencies, "inference_train"),
    "running-metrics": (scores.update_running_metrics, "binary_scores"),
    "daily-predictions": (scores.update_daily_predictions, "class_scores"),
}


def _run_command(options: argparse.Namespace) -> None:
    """Run training, evaluation and prediction end to end, and print the report."""
    sampling = (
        {}
        if options.sample_fraction is None
        else {"sample_fraction": options.sample_fraction}
    )
    if sampling and options.task == "entailment":
        raise SystemExit(
            "The entailment job always trains on all rows, so it takes no --sample-fraction."
        )
    result = _JOBS[options.task](
        get_session(),
        options.train,
        options.test,
        options.output,
        options.format,
        **sampling,
    )
    print(
        json.dumps(
            {"output": result.path, **result.report}, indent=2, ensure_ascii=False
        )
    )


def _train_command(options: argparse.Namespace) -> None:
    """Train and save a model, unless the directory already contains a complete one."""
    _TRAINERS[options.task](get_session(), options.train, options.model, options.format)


def _score_command(options: argparse.Namespace) -> None:
    """Score three-class pairs with a saved model."""
    inference.score_pairs(
        get_session(), options.model, options.pairs, options.output, options.format
    )


def _load_command(options: argparse.Namespace) -> None:
    """Ingest new three-class TSV training files from the inbox."""
    loader = InferenceFileLoader(get_session(), options.root)
    new_files = loader.load_folder(options.inbox)
    print(
        json.dumps(
            {"new_files": new_files, "lines_in_quarantine": loader.quarantine().count()}
        )
    )


def _stream_command(options: argparse.Namespace) -> None:
    """Incrementally update a table from new Parquet files in the inbox."""
    job, table = _STREAMS[options.job]
    job(
        read_parquet_stream(get_session(), options.inbox, SCHEMAS[table]), options.root
    ).show()


def _score_stream_command(options: argparse.Namespace) -> None:
    """Score new question pairs in the inbox with a saved duplicate detection model."""
    stream_df = read_parquet_stream(
        get_session(), options.inbox, SCHEMAS["question_test"]
    )
    pairs.append_duplicate_predictions(stream_df, options.model, options.root).show()


def _calibrate_command(options: argparse.Namespace) -> None:
    """Calibrate a Parquet log of binary classification scores, and show the error before and after."""
    scores_df = (
        get_session().read.schema(SCHEMAS["binary_scores"]).parquet(options.scores)
    )
    calibration.calibrate_log(scores_df, options.output).errors.show(100)


def _superseded_command(options: argparse.Namespace) -> None:
    """List the old versions in an output directory that are safe to expire."""
    for path in VersionedFolder(
        get_session(), options.root, may_replay=not options.no_stream
    ).superseded():
        print(path)


def _query_command(options: argparse.Namespace) -> None:
    """Run a named query over a directory of the standard tables."""
    result_df = get_queries()[options.name](get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_command(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textduet", description="Sentence-pair analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="PATH")
        return subparser

    run = add_command("run", _run_command, "train", "test", "output")
    run.add_argument("task", choices=_JOBS)
    run.add_argument(
        "--sample-fraction",
        type=float,
        help="share of the training pairs to fit on; 1 takes all",
    )
    train = add_command("train", _train_command, "train", "model")
    train.add_argument("task", choices=_TRAINERS)
    score = add_command("score", _score_command, "model", "pairs", "output")
    for command_parser in (run, train, score):
        command_parser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="format of the input pairs",
        )
    add_command("load", _load_command, "inbox", "root")
    add_command("stream", _stream_command, "inbox", "root").add_argument(
        "job", choices=_STREAMS
    )
    add_command("score-stream", _score_stream_command, "model", "inbox", "root")
    add_command("calibrate", _calibrate_command, "scores", "output")
    superseded = add_command("superseded", _superseded_command, "root")
    superseded.add_argument(
        "--no-stream",
        action="store_true",
        help="also list what only a restarted stream would need",
    )
    query = add_command("query", _query_command, "data")
    query.add_argument("name", choices=get_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet to this new folder instead of showing rows",
    )
    add_command("list", _list_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    options.action(options)
