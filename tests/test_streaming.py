"""Check that each stream matches its batch SQL after multiple micro-batches, batch replays and commit failures."""

from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starfit.models.fitting import fit_model, fit_movie_user
from starfit.models.recipes import FOUR_TERMS, build_sequential_recipe
from starfit.queries import streams_sql
from starfit.sources.dataset import Dataset
from starfit.sources.store import VersionedStore, _HadoopFileSystem
from starfit.streaming import charts, effects, ingest, scoring
from starfit.streaming.runner import Pace
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    inject_commit_failure,
    make_ratings_df,
)
from tests.samples import make_edge_case_tables, write_table

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
N_FILES = 4


@pytest.fixture
def stream(spark, odd_dir, tmp_path):
    """Provide a runner that feeds a table to `start_query` file by file and returns the output directory."""
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def run(table_name, start_query):
        def write_input_file(file_index):
            rows = make_edge_case_tables()[table_name][file_index::N_FILES]
            if table_name == "rating_lines":
                (input_dir / f"{file_index}.dat").write_text(
                    "".join(f"{line}\n" for (line,) in rows)
                )
            else:
                write_table(input_dir / f"{file_index}.parquet", table_name, rows)

        def process_available_files():
            start_query(str(input_dir), str(output_dir)).awaitTermination()

        write_input_file(0)
        write_input_file(1)
        process_available_files()

        # Simulate a crash after the sink wrote batch 1 but before the checkpoint commit, so Spark replays the batch.
        for commit_file in Path(output_dir, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        write_input_file(2)
        with inject_commit_failure(), suppress(StreamingQueryException):
            process_available_files()
        write_input_file(3)
        process_available_files()
        process_available_files()
        return str(output_dir)

    return run


def assert_equals_sql(result_df, data_dir, sql):
    assert_same_rows(result_df.collect(), connect_duckdb(data_dir).sql(sql).fetchall())


def test_ingest(spark, odd_dir, stream):
    output_dir = stream(
        "rating_lines",
        lambda *paths: ingest.start_ingest(spark, *paths, ONE_FILE_PER_TRIGGER),
    )
    lines = ingest.read_ingested_lines(spark, output_dir)
    assert_equals_sql(lines.typed, odd_dir, streams_sql.STREAM_INGEST_RATINGS)
    assert lines.rows.count() == len(make_edge_case_tables()["rating_lines"])
    assert {"", "5::7", "::::::"} <= {
        row.raw_line for row in lines.quarantine.collect()
    }


def test_movie_effects(spark, odd_dir, stream):
    output_dir = stream(
        "ratings",
        lambda *paths: effects.start_movie_effects(spark, *paths, ONE_FILE_PER_TRIGGER),
    )
    assert_equals_sql(
        effects.current_movie_effects(spark, output_dir),
        odd_dir,
        streams_sql.STREAM_MOVIE_EFFECTS,
    )


def test_user_effects(spark, odd_dir, stream, any_limits):
    model = fit_movie_user(Dataset(spark, odd_dir).ratings)
    output_dir = stream(
        "new_ratings",
        lambda *paths: effects.start_user_effects(model, *paths, ONE_FILE_PER_TRIGGER),
    )
    assert_equals_sql(
        effects.current_user_effects(spark, output_dir),
        odd_dir,
        streams_sql.STREAM_USER_EFFECTS,
    )


def test_scoring(spark, odd_dir, stream, tmp_path, any_limits):
    dataset = Dataset(spark, odd_dir)
    model_path = str(tmp_path / "model")
    fit_model(
        dataset.ratings, build_sequential_recipe(FOUR_TERMS), dataset.movies
    ).save(model_path)
    output_dir = stream(
        "new_ratings",
        lambda *paths: scoring.start_scoring(
            spark, model_path, *paths, ONE_FILE_PER_TRIGGER
        ),
    )
    assert_equals_sql(
        scoring.scored_ratings(spark, output_dir),
        odd_dir,
        streams_sql.STREAM_SCORE_RATINGS,
    )


def test_error_monitor(spark, odd_dir, stream):
    model = fit_movie_user(Dataset(spark, odd_dir).ratings)
    output_dir = stream(
        "new_ratings",
        lambda *paths: scoring.start_error_monitor(model, *paths, ONE_FILE_PER_TRIGGER),
    )
    assert_equals_sql(
        scoring.read_daily_errors(spark, output_dir),
        odd_dir,
        streams_sql.STREAM_ERROR_MONITOR,
    )


def test_weekly_charts(spark, odd_dir, stream):
    movies_df = Dataset(spark, odd_dir).movies
    output_dir = stream(
        "ratings",
        lambda *paths: charts.start_weekly_top_movies(
            movies_df, *paths, ONE_FILE_PER_TRIGGER, k=2
        ),
    )
    top_two_sql = f"FROM ({streams_sql.STREAM_WEEKLY_TOP_MOVIES}) WHERE place <= 2"
    assert_equals_sql(charts.weekly_charts(spark, output_dir), odd_dir, top_two_sql)


def test_micro_batches_are_processed_incrementally(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    n_batches = 12
    input_dir.mkdir()
    for user_id in range(n_batches):
        write_table(
            input_dir / f"{user_id}.parquet",
            "new_ratings",
            [(user_id, 1, 4.0, None)] * 2,
        )
    model = fit_movie_user(
        make_ratings_df(spark, [(user_id, 1, 3.0) for user_id in range(1000)])
    )
    with patch.object(
        _HadoopFileSystem, "names", autospec=True, side_effect=_HadoopFileSystem.names
    ) as listing_spy:
        query = effects.start_user_effects(
            model, str(input_dir), str(output_dir), ONE_FILE_PER_TRIGGER
        )
        query.awaitTermination()

    assert [batch.numInputRows for batch in query.recentProgress] == [1002] + [2] * (
        n_batches - 1
    )
    states = [batch.stateOperators[0] for batch in query.recentProgress[1:]]
    assert all(
        state.numRowsUpdated == 1 and "rocksdbGetCount" in state.customMetrics
        for state in states
    )
    assert listing_spy.call_count == 2
    assert (
        len(VersionedStore(spark, f"{output_dir}/users").current().notes["layers"]) <= 3
    )
    assert effects.current_user_effects(spark, str(output_dir)).count() == n_batches


def test_rejects_table_ahead_of_checkpoint(spark, odd_dir, tmp_path):
    with VersionedStore(spark, f"{tmp_path}/movies").draft(batch_id=3):
        pass
    with pytest.raises(StreamingQueryException, match="holds batch 3"):
        effects.start_movie_effects(
            spark, Dataset(spark, odd_dir).arrivals("ratings"), str(tmp_path)
        ).awaitTermination()


def test_output_tables_are_empty_without_input(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    ingest.start_ingest(spark, str(input_dir), output_dir).awaitTermination()
    assert ingest.read_ingested_lines(spark, output_dir).typed.count() == 0
    for read_table in (
        effects.current_movie_effects,
        effects.current_user_effects,
        scoring.scored_ratings,
        charts.weekly_charts,
    ):
        assert read_table(spark, output_dir).count() == 0
