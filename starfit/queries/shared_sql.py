"""DuckDB SQL fragments shared by the reference queries.

The reference queries compute expected results naively, one model and one pair at a time. They are intended for
small tables and share no logic with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "release_year",
    "week": "week_index",
}
TWO, THREE, FOUR = (("movie", "user", "genres", "year")[:n] for n in (2, 3, 4))

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
IS_VALID_TIMESTAMP = "rated_at BETWEEN 0 AND 253402300799"
RATED_ON = "(DATE '1970-01-01' + (rated_at // 86400)::INT)"
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"

_YEAR_TEXT = "left(right(title, 5), -1)"
RELEASE_YEAR = f"try_cast(regexp_extract({_YEAR_TEXT}, '^{WHITESPACE_PATTERN}([+-]?[0-9]+){WHITESPACE_PATTERN}$', 1) AS INT)"


def period_index_sql(period_seconds: int) -> str:
    return f"((rated_at::HUGEINT - (rated_at % {period_seconds} + {period_seconds}) % {period_seconds}) // {period_seconds})::BIGINT"


def enriched(table: str, where: str = IS_USABLE) -> str:
    return f"""(
        SELECT user_id, movie_id, rating, rated_at, title, genres, {RELEASE_YEAR} AS release_year
        FROM {table} LEFT JOIN movies USING (movie_id) WHERE {where})"""


def grid(size: int, steps_per_unit: int = 1) -> str:
    return f"(SELECT range::INT AS grid_index, range::DOUBLE / {steps_per_unit} AS penalty FROM range({size}))"


def fixed_penalty_sql(penalty: float | str) -> str:
    return f"(SELECT 0 AS grid_index, ({penalty})::DOUBLE AS penalty)"


TRAIN, PROBE, NEW = (
    f"(SELECT * FROM {name} WHERE {IS_USABLE})"
    for name in ("ratings", "probe_ratings", "new_ratings")
)
RICH_TRAIN, RICH_PROBE, RICH_NEW = map(
    enriched, ("ratings", "probe_ratings", "new_ratings")
)


def fitted(
    train: str,
    terms: Sequence[str],
    penalties: str = fixed_penalty_sql(5),
    mu_of: str | None = None,
    final: bool = False,
) -> str:
    """Build the CTEs `setting` (grid_index, penalty, mu) and, per term, `<term>_effects` (grid_index, key, n, effect)."""
    ctes = [
        f"setting AS (SELECT *, (SELECT avg(rating) FROM {mu_of or train}) AS mu FROM {penalties})",
        f"stage_0 AS (SELECT * FROM {train}, setting)",
    ]
    for index, term in enumerate(terms):
        previous_terms, penalty = (
            (terms[:2], "14")
            if final and term == "year"
            else (terms[:index], "penalty")
        )
        residual = " - ".join(
            ["rating - mu", *(f"{name}_effect" for name in previous_terms)]
        )
        ctes += [
            f"""{term}_effects AS (
                SELECT grid_index, {KEYS[term]} AS key, count(*) AS n,
                       sum({residual}) / (count(*) + {penalty}) AS effect
                FROM stage_{index} GROUP BY grid_index, penalty, key)""",
            f"""stage_{index + 1} AS (
                SELECT s.*, e.effect AS {term}_effect FROM stage_{index} s JOIN {term}_effects e
                ON s.grid_index = e.grid_index AND s.{KEYS[term]} IS NOT DISTINCT FROM e.key)""",
        ]
    return ",\n".join(ctes)


def predicted(
    train: str,
    test: str,
    terms: Sequence[str],
    penalties: str = fixed_penalty_sql(5),
    **options: str | bool,
) -> str:
    """Build a subquery that scores each test row per penalty, adding `<term>_n`, `<term>_effect` and `prediction`."""
    columns = "".join(
        f"{term}_effects.n AS {term}_n, {term}_effects.effect AS {term}_effect, "
        for term in terms
    )
    joins = " ".join(
        f"""LEFT JOIN {term}_effects
            ON t.grid_index = {term}_effects.grid_index AND t.{KEYS[term]} IS NOT DISTINCT FROM {term}_effects.key"""
        for term in terms
    )
    prediction_expr = " + ".join(
        ["t.mu", *(f"{term}_effects.effect" for term in terms)]
    )
    return f"""(
        WITH {fitted(train, terms, penalties, **options)}
        SELECT t.*, {columns}{prediction_expr} AS prediction FROM (SELECT * FROM {test}, setting) t {joins})"""


def curve(
    train: str,
    test: str,
    terms: Sequence[str],
    penalties: str = fixed_penalty_sql(5),
    **options: str | bool,
) -> str:
    """Build a subquery with one row per penalty: grid_index, penalty, rmse, n_scored, n_total and is_best."""
    return f"""(
        SELECT *, {is_best("rmse", "grid_index")} AS is_best FROM (
            SELECT grid_index, g.penalty, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
                   count(prediction) AS n_scored, count(rating) AS n_total
            FROM {penalties} g LEFT JOIN {predicted(train, test, terms, penalties, **options)} USING (grid_index)
            GROUP BY ALL))"""


def is_best(error_column: str, tie_breaker: str) -> str:
    return f"{error_column} IS NOT NULL AND rank() OVER (ORDER BY round({error_column}, 12) NULLS LAST, {tie_breaker}) = 1"


def union(queries: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


SCORED_PROBE = (
    f"(SELECT * FROM {predicted(TRAIN, PROBE, TWO)} WHERE prediction IS NOT NULL)"
)
