"""DuckDB reference SQL for the queries in `raw_files`."""

from starfit.queries.shared_sql import (
    WHITESPACE_PATTERN,
    FOUR,
    RELEASE_YEAR,
    THREE,
    TWO,
    IS_USABLE,
    curve,
    fitted,
    fixed_penalty_sql,
    grid,
    predicted,
    union,
)


def _extract_number_sql(field_index: int) -> str:
    decimal_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"regexp_extract(fields[{field_index}], '^{WHITESPACE_PATTERN}({decimal_pattern}){WHITESPACE_PATTERN}$', 1)"


def _parse_bigint_sql(field_index: int) -> str:
    return f"try_cast(trunc(try_cast({_extract_number_sql(field_index)} AS DECIMAL(38, 18))) AS BIGINT)"


def _stratified_sample_sql(source: str, seed: int, sample_divisor: int) -> str:
    row_hash = f"md5(concat_ws('|', {seed}, user_id, movie_id, trunc(2 * rating)::BIGINT, rated_at))"
    return f"""
        SELECT * EXCLUDE (stratum), row_number() OVER (PARTITION BY stratum ORDER BY {row_hash}, rating, title, genres)
                                    <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_divisor}) AS drawn
        FROM (SELECT s.*, len(list_filter(list_distinct(quartiles), lambda q: q > lowest AND q < rating)) AS stratum
              FROM {source} s, (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles, min(rating) AS lowest
                                FROM {source}))"""


INGEST_RATINGS = f"""
SELECT *, {IS_USABLE} AS usable FROM (
    SELECT {_parse_bigint_sql(1)} AS user_id, {_parse_bigint_sql(2)} AS movie_id,
           CASE WHEN isfinite(try_cast({_extract_number_sql(3)} AS DOUBLE)) THEN {_extract_number_sql(3)}::DOUBLE END AS rating,
           {_parse_bigint_sql(4)} AS rated_at
    FROM (SELECT string_split(raw_line, '::') AS fields FROM rating_lines))"""

INGEST_MOVIES = f"""
SELECT *, {RELEASE_YEAR} AS release_year, movie_id IS NOT NULL AS usable FROM (
    SELECT {_parse_bigint_sql(1)} AS movie_id, coalesce(fields[2], '') AS title, coalesce(fields[3], '') AS genres
    FROM (SELECT string_split(raw_line, '::') AS fields FROM movie_lines))"""

_SPLIT_CTES = f"""
joined AS MATERIALIZED (
    SELECT user_id, movie_id, rating, rated_at, title, genres, release_year
    FROM ({INGEST_RATINGS}) r LEFT JOIN ({INGEST_MOVIES}) USING (movie_id) WHERE r.usable),
first_draw AS MATERIALIZED ({_stratified_sample_sql("joined", 1, 10)}),
judged AS MATERIALIZED (
    SELECT * EXCLUDE (drawn), drawn AND user_id IN (SELECT user_id FROM first_draw WHERE NOT drawn)
                                    AND movie_id IN (SELECT movie_id FROM first_draw WHERE NOT drawn) AS held
    FROM first_draw),
holdout AS (SELECT * EXCLUDE (held) FROM judged WHERE held),
development AS (SELECT * EXCLUDE (held) FROM judged WHERE NOT held),
second_draw AS MATERIALIZED ({_stratified_sample_sql("development", 2, 5)}),
train AS (SELECT * EXCLUDE (drawn) FROM second_draw WHERE NOT drawn),
test AS (SELECT * EXCLUDE (drawn) FROM second_draw WHERE drawn)"""

PREPARE_RATING_SETS = f"""
WITH {_SPLIT_CTES}
{union([f"SELECT *, '{name}' AS set_name FROM {name}" for name in ("train", "test", "holdout")])}"""

PROFILE_REPORT = f"""
WITH {_SPLIT_CTES}
SELECT 'movie' AS profile, movie_id::VARCHAR AS group_key, count(*) AS n, avg(rating) AS mean_rating
FROM development GROUP BY ALL
UNION ALL SELECT 'user', user_id::VARCHAR, count(*), avg(rating) FROM development GROUP BY ALL
UNION ALL SELECT 'genres', genres, count(*), avg(rating) FROM train GROUP BY ALL
UNION ALL SELECT 'year', release_year::VARCHAR, count(*), avg(rating) FROM train GROUP BY ALL
UNION ALL SELECT 'pattern', pattern_text,
                 coalesce(sum(n * len(regexp_extract_all(title, pattern_text))), 0)::BIGINT, NULL
          FROM title_patterns LEFT JOIN (SELECT title, count(*) AS n FROM development GROUP BY ALL) ON true GROUP BY 2
UNION ALL SELECT 'missing_cells', NULL, 6 * count(*) - count(user_id) - count(movie_id) - count(rating)
                 - count(rated_at) - count(title) - count(genres), NULL FROM development"""

_HOLDOUT_SEARCH = curve("development", "holdout", FOUR, grid(11), mu_of="train")
_SEARCHES = {
    "movie_user": curve("train", "test", TWO, grid(101, 10)),
    "genre": curve("train", "test", THREE, grid(11)),
    "year": curve("train", "test", FOUR, grid(11)),
    "holdout": _HOLDOUT_SEARCH,
}
_CURVES = union(
    [
        f"SELECT '{name}' AS search_name, * FROM {search_sql}"
        for name, search_sql in _SEARCHES.items()
    ]
)

TUNING_CURVES = f"WITH {_SPLIT_CTES} SELECT * EXCLUDE (n_total) FROM ({_CURVES})"


def _best_penalty_sql(search_name: str) -> str:
    return fixed_penalty_sql(
        f"SELECT penalty FROM curves WHERE is_best AND search_name = '{search_name}'"
    )


_MODELS = {
    "mu": curve("train", "test", (), fixed_penalty_sql("NULL")),
    "mu + movie": curve("train", "test", TWO[:1], fixed_penalty_sql(0)),
    "mu + movie + user": curve("train", "test", TWO, fixed_penalty_sql(0)),
    "mu + movie_reg + user_reg": curve(
        "train", "test", TWO, _best_penalty_sql("movie_user")
    ),
    "mu + movie_reg + user_reg + genre_reg": curve(
        "train", "test", THREE, _best_penalty_sql("genre")
    ),
    "mu + movie_reg + user_reg + genre_reg + years_reg": curve(
        "train", "test", FOUR, _best_penalty_sql("year"), final=True
    ),
    "final hold out test": curve(
        "development",
        "holdout",
        FOUR,
        _best_penalty_sql("holdout"),
        mu_of="train",
        final=True,
    ),
}
_LEADERBOARD_ROWS = [
    f"SELECT {step} AS step, '{model}' AS model, penalty, rmse, n_scored, n_total FROM {metrics_sql}"
    for step, (model, metrics_sql) in enumerate(_MODELS.items(), 1)
]

MODEL_LEADERBOARD = (
    f"WITH {_SPLIT_CTES}, curves AS MATERIALIZED ({_CURVES}) {union(_LEADERBOARD_ROWS)}"
)

_BEST_PENALTY_CTE = f"chosen AS MATERIALIZED {fixed_penalty_sql(f'coalesce((SELECT penalty FROM {_HOLDOUT_SEARCH} WHERE is_best), 0)')}"
_TUNED_EFFECTS = [
    f"SELECT '{term}', key::VARCHAR, n, penalty, effect FROM {term}_effects, chosen"
    for term in THREE
]

PUBLISH_FINAL_MODEL = f"""
WITH {_SPLIT_CTES}, {_BEST_PENALTY_CTE}, {fitted("development", FOUR, "chosen", mu_of="train", final=True)}
SELECT 'mu' AS term, NULL::VARCHAR AS group_key, count(*) AS n_ratings, NULL::DOUBLE AS penalty, avg(rating) AS effect
FROM train
UNION ALL SELECT 'year', key::VARCHAR, n, 14, effect FROM year_effects
UNION ALL {union(_TUNED_EFFECTS)}"""

SCORE_FINAL_HOLDOUT = f"""
WITH {_SPLIT_CTES}, {_BEST_PENALTY_CTE}
SELECT user_id, movie_id, rating, rated_at, genres, release_year, prediction, rating - prediction AS residual
FROM {predicted("development", "holdout", FOUR, "chosen", mu_of="train", final=True)}"""
