"""DuckDB reference SQL for the queries in `exploration`."""

from starfit.queries.shared_sql import IS_VALID_TIMESTAMP, RATED_ON, RICH_TRAIN, TRAIN

MOVIE_POPULARITY = f"""
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY mean_rating DESC, movie_id) AS place
FROM {RICH_TRAIN} GROUP BY movie_id, title"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY mean_rating DESC, user_id) AS place
FROM {TRAIN} GROUP BY user_id"""

GENRE_RANKING = f"""
SELECT genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY mean_rating DESC, genres) AS place
FROM {RICH_TRAIN} GROUP BY genres"""

RELEASE_YEAR_PROFILE = f"""
SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating,
       row_number() OVER (ORDER BY n_ratings DESC, release_year) = 1 AS is_busiest
FROM {RICH_TRAIN} GROUP BY release_year"""

YEAR_VOLUME = f"""
SELECT release_year, count(*) AS n_ratings FROM {RICH_TRAIN} GROUP BY release_year
ORDER BY n_ratings DESC, release_year OFFSET 1"""

YEAR_TREND = f"""
WITH years AS (
    SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {RICH_TRAIN} WHERE release_year IS NOT NULL GROUP BY ALL),
near AS (
    SELECT a.*, b.release_year - a.release_year AS d, b.mean_rating AS y,
           b.n_ratings * pow(1 - pow(abs(d) / 10, 3), 3) AS w
    FROM years a JOIN years b ON abs(b.release_year - a.release_year) < 10)
SELECT release_year, n_ratings, mean_rating,
       if(count(*) = 1, mean_rating, (sum(w * d * d) * sum(w * y) - sum(w * d) * sum(w * d * y))
                                     / (sum(w) * sum(w * d * d) - pow(sum(w * d), 2))) AS smoothed_rating
FROM near GROUP BY release_year, n_ratings, mean_rating"""

MOVIE_STATS_PER_ROW = f"""
SELECT movie_id, user_id, rating, title, count(*) OVER same AS n_ratings, avg(rating) OVER same AS mean_rating
FROM {RICH_TRAIN} WINDOW same AS (PARTITION BY movie_id)"""

USER_STATS_PER_ROW = f"""
SELECT user_id, movie_id, rating, title, count(*) OVER same AS n_ratings, avg(rating) OVER same AS mean_rating
FROM {RICH_TRAIN} WINDOW same AS (PARTITION BY user_id)"""

YEAR_MEAN_PER_ROW = f"""
SELECT user_id, movie_id, rating, release_year, avg(rating) OVER (PARTITION BY release_year) AS mean_rating
FROM {RICH_TRAIN}"""

SPREAD_BY_SUPPORT = f"""
SELECT entity, pow(2, floor(log2(n)))::BIGINT AS support_band, count(*) AS n_entities, sum(n)::BIGINT AS n_ratings,
       avg(mean) AS mean_of_means, stddev_samp(mean) AS sd_of_means
FROM (SELECT 'movie' AS entity, count(*) AS n, avg(rating) AS mean FROM {TRAIN} GROUP BY movie_id
      UNION ALL SELECT 'user', count(*), avg(rating) FROM {TRAIN} GROUP BY user_id)
GROUP BY ALL"""

MONTHLY_RATING_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', {RATED_ON}) AS first_day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating
    FROM {TRAIN} WHERE {IS_VALID_TIMESTAMP} GROUP BY ALL)
SELECT strftime(a.first_day, '%Y-%m') AS rating_month, a.n_ratings, a.n_users, a.mean_rating,
       sum(b.n_ratings * b.mean_rating) / sum(b.n_ratings) AS trailing_mean
FROM months a JOIN months b ON date_diff('month', b.first_day, a.first_day) BETWEEN 0 AND 11 GROUP BY ALL"""

MOVIE_AGE_PROFILE = f"""
SELECT (year({RATED_ON}) - release_year)::INT AS age_years, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM {RICH_TRAIN} WHERE {IS_VALID_TIMESTAMP} AND release_year IS NOT NULL GROUP BY ALL"""
