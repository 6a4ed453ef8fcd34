"""Explicit schemas for the input tables. Schema inference is not used."""

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
LINES_SCHEMA = "raw_line STRING"
PATTERNS_SCHEMA = "pattern_text STRING"

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
IS_USABLE_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
