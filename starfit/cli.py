"""Run a job or a query from the command line: `python -m starfit --help`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starfit.models.additive import AdditiveModel
from starfit.models.fitting import fit_model
from starfit.models.leaderboard import DEFAULT_GRIDS
from starfit.models.recipes import (
    DEFAULT_PENALTY,
    FOUR_TERMS,
    validate_penalty,
    penalty_grid,
    build_sequential_recipe,
)
from starfit.plans import deliveries, ingest, prepare, publish, report, study, tuning
from starfit.queries import all_queries
from starfit.session import build_session
from starfit.sources import schemas
from starfit.sources.scratch import literal_table
from starfit.sources.store import save_table
from starfit.streaming import charts, effects, scoring
from starfit.streaming.ingest import read_ingested_lines, start_ingest
from starfit.streaming.runner import Pace

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        args.command(spark, args).show(args.show, truncate=60)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"starfit: error: {error}") from error


def ingest_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load rating lines into a typed table and a quarantine."""
    return (
        ingest.ingest_ratings(spark, args.rating_lines, args.output)
        .rows.groupBy("destination")
        .count()
    )


def ingest_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load catalogue lines into a typed table and a quarantine, and list repeated ids."""
    return ingest.ingest_movies(spark, args.movie_lines, args.output).version.read(
        "repeated_ids"
    )


def prepare_sets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store train, test and hold-out sets from the raw files."""
    prepared = prepare.prepare_sets(
        spark, args.rating_lines, args.movie_lines, args.output, _split_from_args(args)
    )
    return prepared.rows.groupBy("set_name").count()


def write_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the exploration tables for the raw files."""
    patterns = literal_table(
        spark,
        [(pattern,) for pattern in dict.fromkeys(args.pattern)],
        schemas.PATTERNS_SCHEMA,
    )
    stored = report.write_report(
        spark,
        args.rating_lines,
        args.movie_lines,
        patterns,
        args.output,
        _split_from_args(args),
    )
    tables = [(name, f"{stored.path}/{name}") for name in sorted(stored.schemas)]
    return literal_table(spark, tables, "name STRING, path STRING")


def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the four penalty searches for the raw files."""
    prepared = prepare.prepare_sets(
        spark, args.rating_lines, args.movie_lines, args.output, _split_from_args(args)
    )
    curves = tuning.read_tuning_curves(
        tuning.tune(prepared, args.output, {**DEFAULT_GRIDS, **dict(args.grid)})
    )
    return curves.filter("is_best").select("search_name", "penalty", "rmse", "n_scored")


def run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the whole study, from the raw files to the ledger of seven models."""
    ledger = study.run_study(
        spark,
        args.rating_lines,
        args.movie_lines,
        args.output,
        _split_from_args(args),
        dict(args.grid),
    )
    return ledger.orderBy("step")


def publish_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit the final model from the raw files and store it."""
    model = publish.publish_final_model(
        spark,
        args.rating_lines,
        args.movie_lines,
        args.model,
        args.work,
        _split_from_args(args),
    )
    return _summarize_model(model)


def score_holdout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the stored hold-out with a stored model."""
    return publish.score_holdout(spark, args.model, args.sets, args.output).read(
        "error"
    )


def fit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and store a model with chosen effects from typed ratings."""
    movies = args.movies and spark.read.schema(schemas.MOVIES_SCHEMA).parquet(
        args.movies
    )
    recipe = build_sequential_recipe(
        [term for term, _ in args.effects], dict(args.effects)
    )
    return _summarize_model(
        fit_model(_read_ratings(spark, args), recipe, movies, args.mu).save(args.model)
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score typed ratings with a stored model."""
    return publish.score_ratings(
        _read_ratings(spark, args), args.model, args.output
    ).read("error")


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert typed ratings into the table of each user's current rating per movie."""
    return (
        deliveries.LatestRatingsTable(spark, args.output)
        .merge(_read_ratings(spark, args))
        .groupBy("outcome")
        .count()
    )


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add a delivery of typed ratings to a stored movie and user model."""
    return _summarize_model(
        deliveries.refresh_model(
            _read_ratings(spark, args), args.delivery_id, args.model
        )
    )


def stream_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest files of rating lines as they arrive."""
    start_ingest(
        spark, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return read_ingested_lines(spark, args.output).rows.groupBy("destination").count()


def stream_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep movie effects current as typed ratings arrive."""
    effects.start_movie_effects(
        spark, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return effects.current_movie_effects(spark, args.output)


def stream_users(spark: SparkSession, args: Arguments) -> DataFrame:
    """Continue a stored movie and user model's user effects as typed ratings arrive."""
    model = AdditiveModel.load(spark, args.model)
    effects.start_user_effects(
        model, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return effects.current_user_effects(spark, args.output)


def stream_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score typed ratings with a stored model as they arrive."""
    scoring.start_scoring(
        spark, args.model, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return scoring.scored_ratings(spark, args.output)


def stream_errors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a stored model's daily error as typed ratings arrive."""
    model = AdditiveModel.load(spark, args.model)
    scoring.start_error_monitor(
        model, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return scoring.read_daily_errors(spark, args.output).orderBy(
        "day_index", ascending=False
    )


def stream_charts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep each week's most rated movies current as typed ratings arrive."""
    movies = spark.read.schema(schemas.MOVIES_SCHEMA).parquet(args.movies)
    charts.start_weekly_top_movies(
        movies, args.arrivals, args.output, _trigger_from_args(args)
    ).awaitTermination()
    return charts.weekly_charts(spark, args.output).orderBy(
        ["week_index", "place"], ascending=[False, True]
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a dataset folder."""
    result = all_queries()[args.name](spark, args.dataset)
    return save_table(result, args.output) if args.output else result


_PATH_HELP = {
    "rating_lines": "text file or folder of user::movie::rating::time lines",
    "movie_lines": "text file or folder of movie::title::genres lines",
    "ratings": f"Parquet table with {schemas.RATINGS_SCHEMA}",
    "movies": f"Parquet table with {schemas.MOVIES_SCHEMA}",
    "arrivals": "folder in which files arrive",
    "dataset": "folder of Parquet tables with the standard names",
    "model": "the model's folder",
    "sets": "the output folder of prepare-sets",
    "output": "folder for the results",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starfit", description="Rating analytics and prediction on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one from spark-submit, else local",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument("--log-level", default="ERROR", help="Spark's log level")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(path, help=_PATH_HELP[path])
        if {"rating_lines", "movie_lines"} <= set(paths):
            for field in fields(prepare.Split):
                sub.add_argument(
                    f"--{field.name.replace('_', '-')}",
                    type=type(field.default),
                    default=field.default,
                )
        if "arrivals" in paths:
            sub.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, with a batch every '5 minutes', say",
            )
            sub.add_argument("--max-files", type=int, help="files per batch")
        return sub

    raw = ("rating_lines", "movie_lines")
    add(ingest_ratings, "rating_lines", "output")
    add(ingest_movies, "movie_lines", "output")
    add(prepare_sets, *raw, "output")
    add(write_report, *raw, "output").add_argument(
        "--pattern", action="append", default=[], help="title search"
    )
    for sub in (add(tune, *raw, "output"), add(run_study, *raw, "output")):
        sub.add_argument(
            "--grid",
            type=_grid,
            action="append",
            default=[],
            metavar="SEARCH=START:STOP:STEP",
        )
    add(publish_model, *raw, "model").add_argument(
        "--work", help="folder for sets and curves, such as a study's"
    )
    add(score_holdout, "model", "sets", "output")
    fitting = add(fit, "ratings", "model")
    fitting.add_argument(
        "effects",
        type=_effect,
        nargs="+",
        metavar="TERM[=PENALTY]",
        help="in order of fitting",
    )
    fitting.add_argument("--movies", help=_PATH_HELP["movies"])
    fitting.add_argument(
        "--mu", type=float, help="use this instead of the training mean"
    )
    add(score, "model", "ratings", "output")
    add(merge, "ratings", "output")
    add(refresh, "ratings", "model").add_argument(
        "delivery_id", help="a delivery with a known id is skipped"
    )
    add(stream_ingest, "arrivals", "output")
    add(stream_movies, "arrivals", "output")
    for command in (stream_users, stream_score, stream_errors):
        add(command, "model", "arrivals", "output")
    add(stream_charts, "movies", "arrivals", "output")
    querying = add(query, "dataset")
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument("--output", help="also store the whole result in this folder")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _grid(text: str) -> tuple[str, list[float]]:
    name, bounds = _setting(text)
    if name not in DEFAULT_GRIDS:
        raise argparse.ArgumentTypeError(
            f"the search must be one of {', '.join(DEFAULT_GRIDS)}"
        )
    return name, penalty_grid(*map(float, bounds.split(":")))


def _effect(text: str) -> tuple[str, float]:
    term, _, penalty = text.partition("=")
    if term not in FOUR_TERMS:
        raise argparse.ArgumentTypeError(
            f"the term must be one of {', '.join(FOUR_TERMS)}"
        )
    try:
        return term, validate_penalty(float(penalty or DEFAULT_PENALTY))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _split_from_args(args: Arguments) -> prepare.Split:
    return prepare.Split(
        **{field.name: getattr(args, field.name) for field in fields(prepare.Split)}
    )


def _trigger_from_args(args: Arguments) -> Pace:
    return Pace(args.every, args.max_files)


def _read_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.RATINGS_SCHEMA).parquet(args.ratings)


def _summarize_model(model: AdditiveModel) -> DataFrame:
    rows = [
        (term, model.penalties[term], table.n_rows, model.mean.mu)
        for term, table in model.effects.items()
    ]
    return literal_table(
        model.spark, rows, "term STRING, penalty DOUBLE, n_groups BIGINT, mu DOUBLE"
    )
