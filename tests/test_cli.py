"""Smoke tests for every CLI command, using small synthetic files."""

from pathlib import Path

import pytest

from starfit import cli
from starfit.queries import all_queries
from starfit.sources.store import load_table
from tests.samples import make_edge_case_tables


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_raw_files_to_scored_holdout(run, tmp_path):
    raw_dirs = [tmp_path / "rating_lines", tmp_path / "movie_lines"]
    work_dir = tmp_path / "work"
    for raw_dir in raw_dirs:
        raw_dir.mkdir()
        (raw_dir / "0.dat").write_text(
            "".join(f"{line}\n" for (line,) in make_edge_case_tables()[raw_dir.name]),
            encoding="utf-8",
        )
    grid_args = [f"--grid={name}=2:2:1" for name in ("movie_user", "genre", "year")]

    assert "quarantine" in run("ingest-ratings", raw_dirs[0], work_dir / "ratings")
    assert "n_listings" in run("ingest-movies", raw_dirs[1], work_dir / "movies")
    assert "holdout" in run("prepare-sets", *raw_dirs, work_dir)
    assert "year_trend" in run(
        "write-report", *raw_dirs, work_dir, "--pattern", "Lantern"
    )
    assert "2.0" in run("tune", *raw_dirs, work_dir, *grid_args)
    assert "final hold out test" in run("run-study", *raw_dirs, work_dir, *grid_args)
    assert "14.0" in run(
        "publish-model", *raw_dirs, tmp_path / "model", "--work", work_dir
    )
    assert "n_scored" in run(
        "score-holdout", tmp_path / "model", work_dir, tmp_path / "scored"
    )
    assert "quarantine" in run("stream-ingest", raw_dirs[0], tmp_path / "stream")
    assert [path.parent.name for path in work_dir.rglob("v000002")] == ["ledger"]


def test_typed_table_and_streaming_commands(spark, run, odd_dir, tmp_path):
    ratings_path, new_ratings_path, movies_path = (
        Path(odd_dir, f"{name}.parquet")
        for name in ("ratings", "new_ratings", "movies")
    )
    model_dir = tmp_path / "model"
    live_model_dir = tmp_path / "live"
    assert "3.25" in run(
        "fit",
        ratings_path,
        model_dir,
        "year=14",
        "movie",
        "--movies",
        movies_path,
        "--mu",
        3.25,
    )
    assert "n_total" in run("score", model_dir, new_ratings_path, tmp_path / "scored")
    assert "inserted" in run("merge", ratings_path, tmp_path / "current")
    assert "user" in run("refresh", ratings_path, live_model_dir, "first")
    assert "last_rated_at" in run(
        "stream-movies", new_ratings_path, tmp_path / "movies", "--max-files", 2
    )
    assert "n_streamed" in run(
        "stream-users", live_model_dir, new_ratings_path, tmp_path / "users"
    )
    assert "prediction" in run(
        "stream-score", model_dir, new_ratings_path, tmp_path / "predictions"
    )
    assert "bias" in run(
        "stream-errors", model_dir, new_ratings_path, tmp_path / "errors"
    )
    assert "week_index" in run(
        "stream-charts", movies_path, new_ratings_path, tmp_path / "charts"
    )
    assert "total" in run(
        "query", odd_dir, "missing_cells", "--output", tmp_path / "result"
    )
    assert load_table(spark, str(tmp_path / "result")).count() == 7


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no finished output"):
        run("score-holdout", tmp_path, tmp_path, tmp_path)
    with pytest.raises(SystemExit):
        run("fit", tmp_path, tmp_path, "movie=-1")
    assert "not negative" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
