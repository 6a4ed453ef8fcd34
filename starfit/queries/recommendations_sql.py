"""DuckDB reference SQL for the queries in `recommendations`."""

from starfit.queries.shared_sql import PROBE, TRAIN, TWO, fitted, predicted

TOP_MOVIES_PER_GENRE = f"""
WITH {fitted(TRAIN, TWO[:1])}
SELECT genres, row_number() OVER (PARTITION BY genres ORDER BY round(mu + effect, 9) DESC, movie_id)::INT AS place,
       movie_id, title, n AS n_ratings, mu + effect AS score
FROM setting, movie_effects JOIN movies ON key = movie_id QUALIFY place <= 10"""

RECOMMEND_TOP_MOVIES = f"""
WITH {fitted(TRAIN, TWO)},
ranking AS (
    SELECT movie_id, effect, row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS position
    FROM movie_effects JOIN movies ON key = movie_id),
offers AS (
    SELECT u.key AS user_id, movie_id, position, mu + ranking.effect + u.effect AS prediction
    FROM setting, user_effects u JOIN ranking ON position <= u.n + 10)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place, movie_id, prediction
FROM offers ANTI JOIN {TRAIN} USING (user_id, movie_id) QUALIFY place <= 10"""

RECOMMENDATION_HIT_RATES = f"""
SELECT place, count(*) AS n_offered, count(best) AS n_rated, count(*) FILTER (best >= 4) AS n_liked,
       sum(n_liked) OVER (ORDER BY place) / sum(n_offered) OVER (ORDER BY place) AS precision_at_place
FROM ({RECOMMEND_TOP_MOVIES})
LEFT JOIN (SELECT user_id, movie_id, max(rating) AS best FROM {PROBE} GROUP BY ALL) USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM {PROBE}) GROUP BY place"""

SIMILAR_MOVIES = f"""
WITH cells AS (
    SELECT user_id, movie_id, avg(rating) - max(prediction) AS residual
    FROM {predicted(TRAIN, TRAIN, TWO)} GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           sum(a.residual * b.residual)
           / nullif(sqrt(sum(pow(a.residual, 2)) * sum(pow(b.residual, 2))), 0) AS similarity
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id)::INT
       AS place, other_movie_id, n_common, similarity
FROM pairs WHERE n_common >= 5 AND similarity > 1e-9 QUALIFY place <= 10"""
