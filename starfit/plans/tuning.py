"""Run penalty grid searches on the prepared splits, persisting each result as soon as it completes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starfit.models.leaderboard import (
    DEFAULT_GRIDS,
    Grids,
    search_curves,
    group_searches_by_fit,
    union_all,
)
from starfit.plans.prepare import PreparedSets
from starfit.session import run_concurrently
from starfit.sources.scratch import checkpoint_with_metrics
from starfit.sources.store import VersionedStore, Version


def tune(
    prepared: PreparedSets, output: str, grids: Grids = DEFAULT_GRIDS
) -> dict[str, Version]:
    """Run the grid searches in `grids`, reusing any saved results for the same splits and grid.

    Each result is written to `output`/curves/<name> as a `curve` table with `best_penalty` metadata.
    """
    spark = prepared.version.spark
    stores = {name: VersionedStore(spark, f"{output}/curves/{name}") for name in grids}
    lineage = {
        name: {"sets": prepared.version.id, "grid": list(grid)}
        for name, grid in grids.items()
    }
    versions = {name: stores[name].reusable(**lineage[name]) for name in grids}

    def run_search_group(group_grids: Grids) -> None:
        best_penalty_exprs = {
            name: f"max(IF(is_best AND search_name = '{name}', penalty, NULL))"
            for name in group_grids
        }
        curves_df, best_penalties = checkpoint_with_metrics(
            search_curves(prepared.sets, group_grids), **best_penalty_exprs
        )
        for name in group_grids:
            with stores[name].draft(
                **lineage[name], best_penalty=best_penalties[name]
            ) as version:
                version.write("curve", curves_df.filter(f"search_name = '{name}'"))
            versions[name] = version

    pending_grids = {
        name: grid for name, grid in grids.items() if versions[name] is None
    }
    run_concurrently(
        spark,
        *(
            partial(run_search_group, group)
            for group in group_searches_by_fit(pending_grids)
        ),
    )
    return versions


def read_tuning_curves(searches: Mapping[str, Version]) -> DataFrame:
    return union_all(version.read("curve") for version in searches.values())
