"""Run the study end to end, from raw files to a persisted leaderboard of models and error metrics."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starfit.models.leaderboard import (
    DEFAULT_GRIDS,
    MODEL_NAMES,
    SEARCHES,
    Grids,
    baseline_results,
    group_searches_by_fit,
    tuned_results,
)
from starfit.plans.prepare import Split, prepare_sets
from starfit.plans.tuning import read_tuning_curves, tune
from starfit.session import run_concurrently
from starfit.sources.keyed import KeyedTable

BASELINE_MODELS = MODEL_NAMES[:3]
LEADERBOARD_SCHEMA = "step INT, model STRING, penalty DOUBLE, rmse DOUBLE, n_scored BIGINT, n_total BIGINT, penalty_tuned_on STRING"


class Leaderboard:
    """Persisted evaluation results with one row per model, upserted by model name."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, LEADERBOARD_SCHEMA, ["model"])
        self._writing = threading.Lock()

    def read(self) -> DataFrame:
        return self._table.read()

    def record(
        self, results: DataFrame, models: Sequence[str], source_id: str | None = None
    ) -> None:
        """Upsert the `results` for `models`. `source_id` identifies the inputs they were computed from."""
        with self._writing:
            self._table.upsert(results, models=list(models), source=source_id)

    def holds(self, model: str, source_id: str) -> bool:
        """Return whether the model's current row was computed from `source_id`."""
        source_ids = (
            v.notes["source"]
            for v in self._table.store.versions()
            if model in v.notes["models"]
        )
        return next(source_ids, None) == source_id


def record_baselines(
    train: DataFrame, test: DataFrame, leaderboard_path: str
) -> DataFrame:
    """Evaluate the three unregularised baselines, upsert the results and return their leaderboard rows."""
    leaderboard = Leaderboard(train.sparkSession, leaderboard_path)
    leaderboard.record(baseline_results(train, test), BASELINE_MODELS)
    results_df = leaderboard.read()
    return results_df.filter(results_df.model.isin(*BASELINE_MODELS))


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    split: Split = Split(),
    grids: Grids = DEFAULT_GRIDS,
) -> DataFrame:
    """Prepare the splits, tune and evaluate the seven models, and return the leaderboard in `output`/ledger.

    Rerunning after an interruption skips completed stages. The final model is tuned and evaluated on the
    same holdout set, as recorded in the `penalty_tuned_on` column.
    """
    prepared = prepare_sets(spark, ratings_path, movies_path, output, split)
    leaderboard = Leaderboard(spark, f"{output}/ledger")

    def evaluate_baselines() -> None:
        if not leaderboard.holds(BASELINE_MODELS[0], prepared.version.id):
            sets = prepared.sets
            leaderboard.record(
                baseline_results(sets.train, sets.test),
                BASELINE_MODELS,
                prepared.version.id,
            )

    def tune_and_record(group_grids: Grids) -> None:
        searches = tune(prepared, output, group_grids)
        models = [MODEL_NAMES[SEARCHES[name].step - 1] for name in group_grids]
        source_id = "+".join(version.id for version in searches.values())
        if not all(leaderboard.holds(model, source_id) for model in models):
            leaderboard.record(
                tuned_results(read_tuning_curves(searches)), models, source_id
            )

    run_concurrently(
        spark,
        evaluate_baselines,
        *(
            partial(tune_and_record, group)
            for group in group_searches_by_fit({**DEFAULT_GRIDS, **grids})
        ),
    )
    return leaderboard.read()
