"""Analyze household records on Spark."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortlab.operators.linear import Logistic
from cohortlab.operators.trees import Boosting, Forest
from cohortlab.plans.pipeline import STEPS, run_pipeline
from cohortlab.plans.settings import Settings
from cohortlab.queries import catalog
from cohortlab.runtime.session import build_session
from cohortlab.schema import FeatureRoles
from cohortlab.sources.artifacts import write_table
from cohortlab.sources.delimited import read_text_lines
from cohortlab.sources.survey_files import FileFormat
from cohortlab.streaming import feeds, intake

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, if not started by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_pipeline_options(add_command("analyze", _analyze))

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=list(catalog()), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet for each table"
    )
    query_parser.add_argument(
        "output_dir", help="folder for the result and for what the query writes"
    )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "landing_dir", help="folder in which headerless survey files land"
    )
    watch_parser.add_argument(
        "output_dir", help="folder for the tables and the stream's checkpoint"
    )
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop after catching up"
    )

    add_command("list", _list)
    return parser


def _add_pipeline_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", help="a headerless delimited file, or a folder or glob of them"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; a rerun replaces them"
    )
    parser.add_argument(
        "--steps",
        nargs="*",
        choices=STEPS,
        default=STEPS,
        help="what to do after the inspection",
    )
    parser.add_argument("--separator", default=",", help="the character between fields")
    parser.add_argument(
        "--columns",
        nargs="+",
        help="field names, with 'label' among them; types are then inferred",
    )
    parser.add_argument(
        "--drop",
        nargs="+",
        default=[],
        help="features to leave out of charts, models and segments",
    )
    parser.add_argument(
        "--forest-rows",
        type=int,
        help="fit each forest tree on at most this many drawn records",
    )
    parser.add_argument(
        "--segment-sample",
        type=int,
        help="segment only this many records, for a quick trial",
    )
    for flag, default, help_text in [
        (
            "--seed",
            Settings.seed,
            "seed of the split, the folds, the trees and k-means",
        ),
        (
            "--test-size",
            Settings.test_size,
            "share of the classed records that is held out",
        ),
        ("--folds", Settings.folds, "cross-validation folds"),
        (
            "--cardinality-limit",
            FeatureRoles.cardinality_limit,
            "most values that a one-hot encoded feature may have",
        ),
        (
            "--max-indicators",
            FeatureRoles.max_indicators,
            "most indicators for one feature; rarer values share the last",
        ),
        ("--forest-trees", Forest.trees, "trees of the random forest"),
        ("--forest-depth", Forest.max_depth, "their greatest depth"),
        ("--boosting-trees", Boosting.trees, "boosting steps"),
        ("--boosting-depth", Boosting.max_depth, "depth of the boosted trees"),
        ("--boosting-rate", Boosting.learning_rate, "learning rate"),
        (
            "--boosting-subsample",
            Boosting.subsample,
            "share of the records that each boosted tree sees",
        ),
        ("--segments", Settings.segments, "number of segments"),
        (
            "--variance-share",
            Settings.variance_share,
            "share of the variance that the components keep",
        ),
    ]:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _analyze(options: argparse.Namespace) -> None:
    """inspect survey files, chart them, train classifiers and find segments"""
    lines_df = read_text_lines(build_session(master=options.master), options.input)
    if options.columns:
        file_format = FileFormat.infer(lines_df, options.columns, options.separator)
    else:
        file_format = FileFormat(separator=options.separator)
    forest = Forest(
        options.forest_trees, options.forest_depth, options.forest_rows, options.seed
    )
    boosting = Boosting(
        options.boosting_trees,
        options.boosting_depth,
        options.boosting_rate,
        options.boosting_subsample,
        options.seed,
    )
    roles = file_format.roles.without(options.drop)
    settings = Settings(
        roles=replace(
            roles,
            cardinality_limit=options.cardinality_limit,
            max_indicators=options.max_indicators,
        ),
        seed=options.seed,
        test_size=options.test_size,
        folds=options.folds,
        learners=(Logistic(), forest, boosting),
        variance_share=options.variance_share,
        segments=options.segments,
        segment_sample=options.segment_sample,
    )
    for step, result_df in run_pipeline(
        lines_df, options.output_dir, options.steps, settings, file_format
    ).items():
        _show_preview(step, result_df)


def _query(options: argparse.Namespace) -> None:
    """run one ready-made query on a folder of tables"""
    spark = build_session(master=options.master)
    query = catalog()[options.name]
    query_kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    _show_preview(
        options.name,
        write_table(
            query(spark, options.data_dir, **query_kwargs),
            f"{options.output_dir}/result",
        ),
    )


def _watch(options: argparse.Namespace) -> None:
    """load survey files as they land, resuming where the last run stopped"""
    spark = build_session(master=options.master)
    lines_df = feeds.read_text_stream(spark, options.landing_dir)
    intake.start_ingest(
        lines_df, options.output_dir, interval=options.interval
    ).awaitTermination()
    _show_preview("files", intake.file_counts(spark, options.output_dir))


def _list(options: argparse.Namespace) -> None:
    """name the ready-made queries"""
    for name, query in catalog().items():
        print(f"{name}: {query.__doc__}")


def _show_preview(title: str, df: DataFrame) -> None:
    print(title)
    df.show(PREVIEW_ROWS, truncate=80)
