"""DuckDB reference SQL for the queries in `errors`."""

from starfit.queries.shared_sql import (
    FOUR,
    KEYS,
    PROBE,
    RICH_PROBE,
    RICH_TRAIN,
    SCORED_PROBE,
    TRAIN,
    predicted,
    union,
)

_SEGMENTS = {
    "genres": "genres",
    "movie_support": "pow(2, floor(log2(movie_n)))::BIGINT::VARCHAR",
    "user_support": "pow(2, floor(log2(user_n)))::BIGINT::VARCHAR",
}
_SEGMENT_QUERIES = [
    f"SELECT '{name}' AS dimension, {sql} AS segment, error FROM scored"
    for name, sql in _SEGMENTS.items()
]

ERROR_BY_SEGMENT = f"""
WITH scored AS (SELECT *, prediction - rating AS error FROM {SCORED_PROBE} LEFT JOIN movies USING (movie_id))
SELECT dimension, segment, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM ({union(_SEGMENT_QUERIES)})
GROUP BY ALL"""

_SEEN_FLAGS = ", ".join(
    f"EXISTS (SELECT 1 FROM train t WHERE t.{KEYS[term]} IS NOT DISTINCT FROM p.{KEYS[term]}) AS {term}_seen"
    for term in FOUR
)

COLD_START_REPORT = f"""
WITH train AS {RICH_TRAIN}, flagged AS (SELECT rating, {_SEEN_FLAGS} FROM {RICH_PROBE} p)
SELECT movie_seen, user_seen, genres_seen, year_seen, count(*) AS n_ratings,
       count(*) / (SELECT count(*) FROM flagged) AS row_share, avg(rating) AS mean_rating
FROM flagged GROUP BY movie_seen, user_seen, genres_seen, year_seen"""

COLD_START_ERRORS = f"""
SELECT movie_n IS NOT NULL AS movie_seen, user_n IS NOT NULL AS user_seen, count(*) AS n_ratings,
       sqrt(avg(pow(rating - mu, 2))) AS mean_only_rmse,
       sqrt(avg(pow(rating - mu - list_sum([0, genres_effect, year_effect, movie_effect, user_effect]), 2)))
       AS fallback_rmse
FROM {predicted(RICH_TRAIN, RICH_PROBE, ["genres", "year", "movie", "user"])} GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
SELECT floor(4 * round(prediction, 9))::BIGINT AS bin_index, count(*) AS n_scored, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
       sqrt(avg(pow(rating - least(greatest(prediction, 0.5), 5), 2))) AS clipped_rmse
FROM {SCORED_PROBE} GROUP BY ALL"""

LARGEST_ERRORS = f"""
SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, user_id, movie_id, rating, rated_at)::INT
       AS place, user_id, movie_id, rating, rated_at, title, prediction
FROM {SCORED_PROBE} LEFT JOIN movies USING (movie_id) QUALIFY place <= 100"""

RANKING_QUALITY = f"""
WITH scored AS (
    SELECT *, round(movie_effect, 9) AS score FROM {predicted(TRAIN, PROBE, ["movie"])} WHERE prediction IS NOT NULL)
SELECT user_id, count(*) AS n_pairs, count(*) FILTER (a.score > b.score) AS n_concordant,
       count(*) FILTER (a.score = b.score) AS n_tied, (n_concordant + n_tied / 2) / n_pairs AS concordance
FROM scored a JOIN scored b USING (user_id) WHERE a.rating > b.rating AND a.movie_id != b.movie_id GROUP BY user_id"""
