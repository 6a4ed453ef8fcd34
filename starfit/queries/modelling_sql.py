"""DuckDB reference SQL for the queries in `modelling`."""

from starfit.queries.shared_sql import (
    FOUR,
    NEW,
    PROBE,
    RICH_TRAIN,
    TRAIN,
    TWO,
    enriched,
    fitted,
    period_index_sql,
    predicted,
    union,
)

_PENALTY_GRID = (
    "(VALUES (0, 0::DOUBLE), (1, 5::DOUBLE)) AS penalties(grid_index, penalty)"
)
_EFFECT_COLUMNS = """n AS n_ratings, max(effect) FILTER (grid_index = 0) AS raw_effect,
                   max(effect) FILTER (grid_index = 1) AS shrunken_effect"""

MOVIE_EFFECTS = f"""
WITH {fitted(TRAIN, TWO[:1], _PENALTY_GRID)}
SELECT key AS movie_id, {_EFFECT_COLUMNS} FROM movie_effects GROUP BY ALL"""

USER_EFFECTS = f"""
WITH {fitted(TRAIN, TWO, _PENALTY_GRID)}
SELECT key AS user_id, {_EFFECT_COLUMNS} FROM user_effects GROUP BY ALL"""

FIT_ADDITIVE_MODEL = f"""
WITH {fitted(RICH_TRAIN, FOUR)}
SELECT 'mu' AS term, NULL::VARCHAR AS group_key, count(*) AS n_ratings, avg(rating) AS effect FROM {TRAIN}
UNION ALL {union([f"SELECT '{term}', key::VARCHAR, n, effect FROM {term}_effects" for term in FOUR])}"""

PREDICT_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at, prediction
FROM {predicted(RICH_TRAIN, enriched("probe_ratings", where="true"), FOUR, final=True)}"""

EXPLAIN_PREDICTIONS = f"""
SELECT user_id, movie_id, rating, rated_at, movie_effect, user_effect, genres_effect, year_effect, prediction
FROM {predicted(RICH_TRAIN, enriched("probe_ratings", where="true"), FOUR, final=True)}"""

_WEEKLY_TRAIN, _WEEKLY_PROBE = (
    f"(SELECT *, {period_index_sql(604800)} AS week_index FROM {relation})"
    for relation in (TRAIN, PROBE)
)

TIME_EFFECT_MODEL = f"""
WITH {fitted(_WEEKLY_TRAIN, (*TWO, "week"))}
SELECT key AS week_index, n AS n_ratings, effect AS week_effect, count(prediction) AS n_scored,
       sqrt(avg(pow(rating - mu - movie_effect - user_effect, 2))) AS rmse_without,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse_with
FROM week_effects
LEFT JOIN {predicted(_WEEKLY_TRAIN, _WEEKLY_PROBE, (*TWO, "week"))} p ON key IS NOT DISTINCT FROM p.week_index
GROUP BY key, n, effect"""

_DAILY_TRAIN, _DAILY_PROBE = (
    f"(SELECT *, {period_index_sql(86400)} AS day FROM {relation})"
    for relation in (TRAIN, PROBE)
)

LOESS_TIME_PREDICTIONS = f"""
WITH days AS (
    SELECT day, count(*) AS n, avg(rating - prediction) AS y FROM {predicted(TRAIN, _DAILY_TRAIN, TWO)} GROUP BY day),
near AS (
    SELECT t.day, days.day - t.day AS d, y, n * pow(1 - pow(abs(d) / 365, 3), 3) AS w
    FROM (SELECT DISTINCT day FROM {_DAILY_PROBE}) t JOIN days ON days.day BETWEEN t.day - 364 AND t.day + 364),
drifts AS (
    SELECT day, if(count(*) = 1, max(y), (sum(w * d * d) * sum(w * y) - sum(w * d) * sum(w * d * y))
                                         / (sum(w) * sum(w * d * d) - pow(sum(w * d), 2))) AS drift
    FROM near GROUP BY day)
SELECT user_id, movie_id, rating, rated_at, prediction + drift AS prediction
FROM {predicted(TRAIN, _DAILY_PROBE, TWO)} LEFT JOIN drifts USING (day)"""


def _entity_effects_sql(train: str) -> str:
    effects_sql = union(
        [
            f"SELECT '{term}' AS term, key AS entity_id, n, effect FROM {term}_effects"
            for term in TWO
        ]
    )
    return f"(WITH {fitted(train, TWO)} {effects_sql})"


REFRESH_MODEL = f"""
SELECT term, entity_id, b.n - coalesce(a.n, 0) AS n_added, a.effect AS old_effect, b.effect AS new_effect
FROM {_entity_effects_sql(f"({TRAIN} UNION ALL {NEW})")} b LEFT JOIN {_entity_effects_sql(TRAIN)} a USING (term, entity_id)"""
