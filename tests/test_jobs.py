"""End-to-end tests for job outputs, failure recovery and reruns. The malformed lines are synthetic."""

import random
from pathlib import Path

import pytest

from starfit.models.additive import AdditiveModel
from starfit.models.fitting import fit_movie_user
from starfit.plans import deliveries, ingest, prepare, publish, report, study, tuning
from starfit.sources import schemas
from starfit.sources.scratch import literal_table
from tests.helpers import (
    assert_same_rows,
    inject_commit_failure,
    make_ratings_df,
    collect_tuples,
    list_scratch_tables,
)
from tests.samples import TINY_TEST, TINY_TRAIN, make_edge_case_tables

SHORT_GRIDS = {
    "movie_user": [0, 2.5],
    "genre": [1, 4],
    "year": [2, 6],
    "holdout": [3, 9],
}


def write_lines(directory, lines, n_files=2):
    directory.mkdir(parents=True, exist_ok=True)
    for part in range(n_files):
        (directory / f"{part}.dat").write_text(
            "".join(f"{line}\n" for line in lines[part::n_files]), encoding="utf-8"
        )
    return str(directory)


def list_committed_versions(directory):
    return sorted(
        str(path.parent.relative_to(directory))
        for path in Path(directory).rglob("_manifest.json")
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    tables = make_edge_case_tables()
    return [
        write_lines(raw_dir / name, [line for (line,) in tables[name]])
        for name in ("rating_lines", "movie_lines")
    ]


@pytest.fixture(scope="module")
def workspace(spark, raw, tmp_path_factory):
    """Return an output directory containing the prepared train, test and holdout splits."""
    output_dir = str(tmp_path_factory.mktemp("workspace"))
    prepare.prepare_sets(spark, *raw, output_dir)
    return output_dir


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    lines = ["1::2::3::4", "1::2::3::4", "", " 1::x::3 "]
    source_dir = write_lines(tmp_path / "in", lines)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        result = ingest.ingest_ratings(spark, source_dir, output_dir)
        assert collect_tuples(result.typed) == [(1, 2, 3.0, 4)] * 2
        assert sorted(row.raw_line for row in result.quarantine.collect()) == [
            "",
            " 1::x::3 ",
        ]
    assert (
        result.version.notes["n_lines"],
        result.version.notes["n_quarantined"],
        list_committed_versions(output_dir),
    ) == (4, 2, ["v000001"])
    assert (
        ingest.ingest_ratings(
            spark, write_lines(tmp_path / "in", [*lines, "5::6::1"]), output_dir
        ).typed.count()
        == 3
    )


def test_ingest_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_route = ingest.route
    monkeypatch.setattr(
        ingest, "route", lambda parsed_df: original_route(parsed_df.filter("usable"))
    )
    with pytest.raises(RuntimeError, match="Read 2 lines"):
        ingest.ingest_ratings(
            spark,
            write_lines(tmp_path / "in", ["1::2::3", "junk"]),
            str(tmp_path / "out"),
        )
    assert list_committed_versions(tmp_path / "out") == []


def test_ingest_reports_duplicate_movie_ids(spark, tmp_path):
    source_dir = write_lines(
        tmp_path / "in",
        ["1::A::x", "1::A::x", "2::B::x", "2.0::B::y", "3::C::x", "::D::x", "::D::x"],
    )
    result = ingest.ingest_movies(spark, source_dir, str(tmp_path / "out"))
    assert sorted(collect_tuples(result.version.read("repeated_ids"))) == [
        (1, 2, False),
        (2, 2, True),
    ]


def test_prepare_sets_cleans_up_scratch_tables(spark, raw, tmp_path):
    tables_before = list_scratch_tables(spark)
    prepared = prepare.prepare_sets(spark, *raw, str(tmp_path))
    assert list_scratch_tables(spark) == tables_before and not prepared.rows.isEmpty()


def test_splits_depend_on_config_but_not_file_layout(spark, raw, workspace, tmp_path):
    lines = [line for (line,) in make_edge_case_tables()["rating_lines"]]
    shuffled_dir = write_lines(
        tmp_path / "in", random.Random(1).sample(lines, len(lines)), 5
    )
    output_dir = str(tmp_path / "out")
    original_rows = prepare.PreparedSets.load(spark, workspace).rows.collect()
    assert_same_rows(
        prepare.prepare_sets(spark, shuffled_dir, raw[1], output_dir).rows.collect(),
        original_rows,
    )
    even_splits = prepare.prepare_sets(
        spark,
        shuffled_dir,
        raw[1],
        output_dir,
        prepare.Split(holdout_share=0, test_share=0.5),
    ).sets
    assert even_splits.holdout.count() == 0
    assert 0 <= even_splits.test.count() - len(original_rows) / 2 <= 2


def test_split_partition_can_be_read_directly(spark, workspace):
    prepared = prepare.PreparedSets.load(spark, workspace)
    holdout_df = spark.read.parquet(f"{prepared.version.path}/ratings/set_name=holdout")
    assert_same_rows(holdout_df.collect(), prepared.sets.holdout.collect())


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.distinct(), "differ"),
        (
            lambda df: df.selectExpr(
                "* EXCEPT (set_name)",
                "IF(user_id = 3, 'holdout', set_name) AS set_name",
            ),
            "nowhere else",
        ),
    ],
)
def test_corrupted_splits_are_not_published(
    spark, raw, tmp_path, monkeypatch, damage, complaint
):
    original_assign_sets = prepare.assign_sets

    def assign_corrupted_sets(*args):
        df, digest = original_assign_sets(*args)
        return damage(df), digest

    monkeypatch.setattr(prepare, "assign_sets", assign_corrupted_sets)
    with pytest.raises(RuntimeError, match=complaint):
        prepare.prepare_sets(spark, *raw, str(tmp_path))
    assert list_committed_versions(tmp_path) == ["movies/v000001", "ratings/v000001"]


def test_report_writes_sorted_profiles_and_chart_tables(spark, raw, workspace):
    report_version = report.write_report(
        spark,
        *raw,
        literal_table(spark, [("Lantern",)], schemas.PATTERNS_SCHEMA),
        workspace,
    )
    for name in ("movie", "user", "genres"):
        means = [row.mean_rating for row in report_version.read(name).collect()]
        assert means == sorted(means, reverse=True)
    year_counts = {
        row.release_year: row.n_ratings for row in report_version.read("year").collect()
    }
    assert dict(collect_tuples(report_version.read("year_volume"))) == {
        year: n for year, n in year_counts.items() if n < max(year_counts.values())
    }
    assert {
        row.release_year for row in report_version.read("year_trend").collect()
    } == set(year_counts) - {None}
    assert [row.place for row in report_version.read("preview").collect()] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_interrupted_study_resumes_without_recomputation_or_duplicates(
    spark, raw, tmp_path
):
    output_dir = str(tmp_path)
    with inject_commit_failure("curves/holdout"), pytest.raises(InterruptedError):
        study.run_study(spark, *raw, output_dir, grids=SHORT_GRIDS)
    assert sorted(
        row.step
        for row in study.Leaderboard(spark, f"{output_dir}/ledger").read().collect()
    ) == [1, 2, 3, 4, 5, 6]

    versions_before = list_committed_versions(output_dir)
    leaderboard_rows = sorted(
        study.run_study(spark, *raw, output_dir, grids=SHORT_GRIDS).collect()
    )
    assert [row.penalty_tuned_on for row in leaderboard_rows] == [None] * 3 + [
        "test"
    ] * 3 + ["holdout"]
    study.run_study(spark, *raw, output_dir, grids=SHORT_GRIDS)
    assert list_committed_versions(output_dir) == sorted(
        [*versions_before, "curves/holdout/v000002", "ledger/v000004"]
    )


def test_tune_reruns_only_searches_with_changed_grids(spark, workspace, tmp_path):
    prepared = prepare.PreparedSets.load(spark, workspace)
    first_run = tuning.tune(prepared, str(tmp_path), {"genre": [1, 4], "year": [2]})
    second_run = tuning.tune(prepared, str(tmp_path), {"genre": [1, 4], "year": [7]})
    assert second_run["genre"].id == first_run["genre"].id
    assert (
        first_run["year"].notes["best_penalty"],
        second_run["year"].notes["best_penalty"],
    ) == (2, 7)
    with pytest.raises(ValueError, match="Unknown"):
        tuning.tune(prepared, str(tmp_path), {"director": [1]})


def test_model_is_published_atomically_and_matches_leaderboard(
    spark, raw, workspace, tmp_path
):
    model_dir = str(tmp_path / "published")
    with inject_commit_failure(model_dir), pytest.raises(InterruptedError):
        publish.publish_final_model(
            spark, *raw, model_dir, workspace, grid=SHORT_GRIDS["holdout"]
        )
    with pytest.raises(FileNotFoundError):
        AdditiveModel.load(spark, model_dir)

    publish.publish_final_model(
        spark, *raw, model_dir, workspace, grid=SHORT_GRIDS["holdout"]
    )
    metrics_df = publish.score_holdout(
        spark, model_dir, workspace, str(tmp_path / "scored")
    ).read("error")
    last_step_df = study.run_study(spark, *raw, workspace, grids=SHORT_GRIDS).filter(
        "step = 7"
    )
    assert_same_rows(
        metrics_df.collect(), last_step_df.select(*metrics_df.columns).collect()
    )


def test_baselines_overwrite_only_their_own_leaderboard_rows(spark, tmp_path):
    leaderboard = study.Leaderboard(spark, str(tmp_path))
    leaderboard.record(
        literal_table(
            spark, [(9, "other", 1.0, 0.5, 1, 1, None)], study.LEADERBOARD_SCHEMA
        ),
        ["other"],
    )
    for test_rows in (TINY_TRAIN, TINY_TEST):
        assert (
            study.record_baselines(
                make_ratings_df(spark, TINY_TRAIN),
                make_ratings_df(spark, test_rows),
                str(tmp_path),
            ).count()
            == 3
        )
    assert sorted(collect_tuples(leaderboard.read().select("step", "n_scored"))) == [
        (1, 5),
        (2, 4),
        (3, 3),
        (9, 1),
    ]


def test_merge_is_atomic_and_idempotent(spark, tmp_path, any_limits):
    table = deliveries.LatestRatingsTable(spark, str(tmp_path))
    existing_rows = [
        (1, 1, 3.0, 10),
        (1, 2, 3.0, 10),
        (1, 3, 3.0, None),
        (1, 4, 3.0, 10),
    ]
    batch_df = make_ratings_df(
        spark,
        [
            (1, 1, 5.0, 9),
            (1, 1, 5.0, None),
            (1, 2, 4.0, 10),
            (1, 3, 1.0, -5),
            (2, 1, 2.0, None),
        ],
    )
    table.merge(make_ratings_df(spark, existing_rows))
    with inject_commit_failure(), pytest.raises(InterruptedError):
        table.merge(batch_df)
    assert_same_rows(table.read().collect(), existing_rows)

    expected_changes = [
        (1, 2, 4.0, 10, "updated"),
        (1, 3, 1.0, -5, "updated"),
        (2, 1, 2.0, None, "inserted"),
    ]
    assert_same_rows(table.merge(batch_df).collect(), expected_changes)
    assert table.merge(batch_df).count() == 0
    assert_same_rows(
        table.read().collect(),
        [
            existing_rows[0],
            existing_rows[3],
            *(change[:4] for change in expected_changes),
        ],
    )


def test_model_refresh_is_atomic_and_idempotent(spark, tmp_path):
    model_dir = str(tmp_path)
    batches = [TINY_TRAIN[:4], TINY_TRAIN[4:], TINY_TEST]
    initial_params = (
        deliveries.refresh_model(make_ratings_df(spark, batches[0]), "0", model_dir)
        .parameters()
        .collect()
    )
    with inject_commit_failure(), pytest.raises(InterruptedError):
        deliveries.refresh_model(make_ratings_df(spark, batches[1]), "1", model_dir)
    assert_same_rows(
        AdditiveModel.load(spark, model_dir).parameters().collect(), initial_params
    )

    for index in (1, 2, 1):
        deliveries.refresh_model(
            make_ratings_df(spark, batches[index]), str(index), model_dir
        )
    full_refit = fit_movie_user(make_ratings_df(spark, TINY_TRAIN + TINY_TEST))
    assert_same_rows(
        AdditiveModel.load(spark, model_dir).parameters().collect(),
        full_refit.parameters().collect(),
    )
