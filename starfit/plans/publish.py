"""Publish the final model and score ratings with a published model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.formulas import rmse
from starfit.models.additive import AdditiveModel
from starfit.models.fitting import fit_model
from starfit.models.leaderboard import DEFAULT_GRIDS
from starfit.models.recipes import build_final_recipe
from starfit.plans.prepare import PreparedSets, Split, prepare_sets
from starfit.plans.tuning import tune
from starfit.sources.store import VersionedStore, Version


def publish_final_model(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    model_dir: str,
    work_dir: str | None = None,
    split: Split = Split(),
    grid: Sequence[float] = DEFAULT_GRIDS["holdout"],
) -> AdditiveModel:
    """Fit the final model on the train and test sets, save it, and return the reloaded model.

    Splits and tuning curves are written to `work_dir` (default: `model_dir`/work). Pass an existing
    study's output directory to reuse its splits and curves.
    """
    work_dir = work_dir or f"{model_dir}/work"
    prepared = prepare_sets(spark, ratings_path, movies_path, work_dir, split)
    search = tune(prepared, work_dir, {"holdout": grid})["holdout"]
    store = VersionedStore(spark, model_dir)
    if store.reusable(search=search.id) is None:
        sets = prepared.sets
        model = fit_model(
            sets.development,
            build_final_recipe(search.notes["best_penalty"] or 0),
            mu=sets.mean,
        )
        with store.draft(search=search.id) as draft:
            model.write(draft)
    return AdditiveModel.load(spark, model_dir)


def score_ratings(ratings: DataFrame, model_dir: str, output: str) -> Version:
    """Score `ratings` and write the `predictions` (per-row prediction and residual) and `error` (summary) tables."""
    spark = ratings.sparkSession
    model_version = VersionedStore(spark, model_dir).current()
    predictions_df = (
        AdditiveModel.read(model_version)
        .predict(ratings)
        .selectExpr("*", "rating - prediction AS residual")
    )
    with VersionedStore(spark, output).draft(model=model_version.id) as output_version:
        output_version.write("predictions", predictions_df)
        metric_exprs = (
            f"{rmse('prediction')} AS rmse",
            "count(residual) AS n_scored",
            "count(*) AS n_total",
        )
        output_version.write(
            "error", output_version.read("predictions").selectExpr(*metric_exprs)
        )
    return output_version


def score_holdout(
    spark: SparkSession, model_dir: str, sets_dir: str, output: str
) -> Version:
    """Run `score_ratings` on the holdout set prepared under `sets_dir`."""
    return score_ratings(
        PreparedSets.load(spark, sets_dir).sets.holdout.drop("title"), model_dir, output
    )
