"""DuckDB reference SQL for the output of the queries in `streams` after all input has been processed."""

from starfit.queries.raw_files_sql import INGEST_RATINGS
from starfit.queries.shared_sql import (
    FOUR,
    NEW,
    RICH_TRAIN,
    TRAIN,
    TWO,
    enriched,
    period_index_sql,
    predicted,
)

STREAM_INGEST_RATINGS = (
    f"SELECT * EXCLUDE (usable) FROM ({INGEST_RATINGS}) WHERE usable"
)

STREAM_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at,
       sum(rating - (SELECT avg(rating) FROM {TRAIN})) / (count(*) + 5) AS effect
FROM {TRAIN} GROUP BY movie_id"""

_HISTORY_AND_STREAM = (
    f"(SELECT *, false AS streamed FROM {TRAIN} UNION ALL SELECT *, true FROM {NEW})"
)

STREAM_USER_EFFECTS = f"""
SELECT user_id, count(*) FILTER (NOT streamed) AS n_history, count(*) FILTER (streamed) AS n_streamed,
       sum(rating - prediction) / (count(*) + 5) AS effect
FROM {predicted(TRAIN, _HISTORY_AND_STREAM, TWO[:1])} WHERE prediction IS NOT NULL
GROUP BY user_id HAVING n_streamed > 0"""

STREAM_SCORE_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at, prediction
FROM {predicted(RICH_TRAIN, enriched("new_ratings", where="true"), FOUR)}"""

STREAM_ERROR_MONITOR = f"""
SELECT {period_index_sql(86400)} AS day_index, count(*) AS n_total, count(prediction) AS n_scored,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse, avg(prediction - rating) AS bias
FROM {predicted(TRAIN, NEW, TWO)} WHERE rated_at IS NOT NULL GROUP BY ALL"""

STREAM_WEEKLY_TOP_MOVIES = f"""
SELECT week_index, row_number() OVER (PARTITION BY week_index ORDER BY count(*) DESC, movie_id)::INT AS place,
       movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, {period_index_sql(604800)} AS week_index FROM {RICH_TRAIN} WHERE rated_at IS NOT NULL)
GROUP BY week_index, movie_id, title QUALIFY place <= 10"""
