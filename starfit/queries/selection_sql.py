"""DuckDB reference SQL for the queries in `selection`."""

from itertools import permutations

from starfit.queries.shared_sql import (
    FOUR,
    IS_VALID_TIMESTAMP,
    PROBE,
    RATED_ON,
    RICH_NEW,
    RICH_PROBE,
    RICH_TRAIN,
    THREE,
    TRAIN,
    TWO,
    curve,
    fitted,
    fixed_penalty_sql,
    grid,
    is_best,
    predicted,
    union,
)

_TRAIN_TEST_CTES = f"""
train AS MATERIALIZED {RICH_TRAIN}, test AS MATERIALIZED {RICH_PROBE},
common AS (
    SELECT * FROM test WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train))"""
_ALL_SPLIT_CTES = f"{_TRAIN_TEST_CTES}, development AS (FROM train UNION ALL FROM test), holdout AS MATERIALIZED {RICH_NEW}"

BASELINE_MODELS = union(
    [
        f"SELECT {n + 1} AS step, '{model}' AS model, rmse, n_scored, n_total"
        f" FROM {curve(TRAIN, PROBE, TWO[:n], fixed_penalty_sql(0))}"
        for n, model in enumerate(("mu", "mu + movie", "mu + movie + user"))
    ]
)

_STEPS = [
    *(curve("train", "test", TWO[:n], fixed_penalty_sql(0)) for n in range(3)),
    curve("train", "test", TWO, "best_4"),
    curve("train", "test", THREE, "best_5"),
    curve("train", "test", FOUR, "best_6", final=True),
    curve("development", "holdout", FOUR, "best_7", mu_of="train", final=True),
]
_STEP_SEARCHES = [
    curve("train", "test", TWO, grid(101, 10)),
    curve("train", "test", THREE, grid(11)),
    curve("train", "test", FOUR, grid(11)),
    curve("development", "holdout", FOUR, grid(11), mu_of="train"),
]
_BEST_PENALTY_CTES = ", ".join(
    f"best_{step} AS MATERIALIZED {fixed_penalty_sql(f'SELECT penalty FROM {search_sql} WHERE is_best')}"
    for step, search_sql in enumerate(_STEP_SEARCHES, 4)
)

LEADERBOARD_ON_GIVEN_SETS = f"""
WITH {_ALL_SPLIT_CTES}, {_BEST_PENALTY_CTES}
{union([f"SELECT {step} AS step, penalty, rmse, n_scored FROM {metrics_sql}" for step, metrics_sql in enumerate(_STEPS, 1)])}"""

_NESTED_MODEL_QUERIES = [
    f"""SELECT {n} AS n_effects, count(*) AS n_scored, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
               avg(abs(rating - prediction)) AS mae FROM {predicted("train", "common", FOUR[:n])}"""
    for n in range(5)
]

COMMON_ROWS_COMPARISON = f"WITH {_TRAIN_TEST_CTES} {union(_NESTED_MODEL_QUERIES)}"

_ABLATIONS = [
    f"SELECT '{excluded_term}' AS left_out, n_scored, rmse"
    f" FROM {curve('train', 'common', [term for term in FOUR if term != excluded_term])}"
    for excluded_term in ("none", *FOUR)
]

EFFECT_ABLATION = f"WITH {_TRAIN_TEST_CTES} {union(_ABLATIONS)}"

_EFFECT_ORDER_QUERIES = [
    f"SELECT '{'>'.join(order)}' AS effect_order, n_scored, rmse FROM {curve('train', 'test', order)}"
    for order in permutations(FOUR)
]

EFFECT_ORDER_COMPARISON = f"WITH {_TRAIN_TEST_CTES} {union(_EFFECT_ORDER_QUERIES)}"

SWEEP_MOVIE_USER = (
    f"SELECT * EXCLUDE (n_total) FROM {curve(TRAIN, PROBE, TWO, grid(101, 10))}"
)

SWEEP_GENRE_YEAR = union(
    [
        f"""SELECT {len(terms)} AS n_effects, grid_index AS penalty, rmse, n_scored, is_best
            FROM {curve(RICH_TRAIN, RICH_PROBE, terms, grid(16))}"""
        for terms in (THREE, FOUR)
    ]
)

SEPARATE_PENALTY_SEARCH = f"""
WITH {fitted(TRAIN, TWO[:1], grid(11))},
points AS (SELECT grid_index AS movie_penalty, range::INT AS user_penalty FROM setting, range(11)),
users AS (
    SELECT movie_penalty, user_penalty, user_id,
           mu + sum(rating - mu - movie_effect) / (count(*) + user_penalty) AS level
    FROM stage_1 JOIN points ON grid_index = movie_penalty GROUP BY movie_penalty, user_penalty, user_id, mu),
errors AS (
    SELECT movie_penalty, user_penalty, rating - level - effect AS error
    FROM {PROBE} JOIN users USING (user_id) JOIN movie_effects ON key = movie_id AND grid_index = movie_penalty)
SELECT *, {is_best("rmse", "movie_penalty, user_penalty")} AS is_best FROM (
    SELECT movie_penalty, user_penalty, sqrt(avg(error * error)) AS rmse, count(error) AS n_scored
    FROM points LEFT JOIN errors USING (movie_penalty, user_penalty) GROUP BY ALL)"""

_FOLDS = [
    f"""SELECT {fold} AS fold, grid_index AS penalty, n_scored, rmse
        FROM {curve(f"(FROM folded WHERE fold != {fold})", f"(FROM folded WHERE fold = {fold})", TWO, grid(11))}"""
    for fold in range(5)
]

KFOLD_PENALTY_SEARCH = f"""
WITH folded AS (SELECT *, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 AS fold FROM {TRAIN})
SELECT *, {is_best("pooled_rmse", "penalty")} AS is_best FROM (
    SELECT *, sqrt(sum(n_scored * rmse * rmse) OVER same / sum(n_scored) OVER same) AS pooled_rmse
    FROM ({union(_FOLDS)}) WINDOW same AS (PARTITION BY penalty))"""

ESTIMATE_PENALTIES = f"""
WITH observed AS (
    SELECT 'movie' AS term, movie_id AS id, rating AS x FROM {TRAIN}
    UNION ALL SELECT 'user', user_id, rating - avg(rating) OVER (PARTITION BY movie_id) FROM {TRAIN}),
centred AS (
    SELECT *, count(*) OVER own AS size, avg(x) OVER own AS own_mean, avg(x) OVER (PARTITION BY term) AS grand_mean
    FROM observed WINDOW own AS (PARTITION BY term, id))
SELECT term, count(DISTINCT id) AS n_groups,
       sum(pow(x - own_mean, 2)) / nullif(count(*) - n_groups, 0) AS within_variance,
       (sum(pow(own_mean - grand_mean, 2)) - (n_groups - 1) * within_variance) / nullif(count(*) - avg(size), 0)
       AS between_variance,
       if(between_variance > 0, within_variance / between_variance, NULL) AS penalty
FROM centred GROUP BY term"""

CLEAN_HOLDOUT_EVALUATION = f"""
WITH {_ALL_SPLIT_CTES},
tuned AS MATERIALIZED (SELECT * FROM {curve("train", "test", FOUR, grid(11))} WHERE is_best),
untouched AS (SELECT * FROM holdout ANTI JOIN development USING (user_id, movie_id))
SELECT (SELECT grid_index FROM tuned) AS penalty, (SELECT rmse FROM tuned) AS tuning_rmse,
       rmse AS holdout_rmse, n_scored, n_total
FROM {curve("development", "untouched", FOUR, fixed_penalty_sql("coalesce((SELECT penalty FROM tuned), 0)"))}"""

ROLLING_BACKTEST = f"""
WITH dated AS (SELECT *, year({RATED_ON})::INT AS rated_year FROM {TRAIN} WHERE {IS_VALID_TIMESTAMP}),
past AS (
    SELECT *, avg(rating) OVER (PARTITION BY test_year) AS mu
    FROM dated JOIN (SELECT DISTINCT rated_year AS test_year FROM dated) ON rated_year < test_year),
levels AS (
    SELECT test_year, movie_id, max(mu) + sum(rating - mu) / (count(*) + 5) AS level FROM past GROUP BY ALL),
leniency AS (
    SELECT test_year, user_id, sum(rating - level) / (count(*) + 5) AS effect
    FROM past JOIN levels USING (test_year, movie_id) GROUP BY ALL)
SELECT test_year, count(*) AS n_total, count(level + effect) AS n_scored,
       sqrt(avg(pow(rating - level - effect, 2))) AS rmse
FROM (SELECT *, rated_year AS test_year FROM dated)
LEFT JOIN levels USING (test_year, movie_id) LEFT JOIN leniency USING (test_year, user_id)
GROUP BY test_year"""
