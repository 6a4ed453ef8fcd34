"""DuckDB reference SQL for the queries in `preparation`."""

from starfit.queries.shared_sql import NEW, TRAIN, IS_USABLE, enriched, union

_ALL_ENRICHED_RATINGS = enriched("ratings", where="true")

ENRICH_RATINGS = f"SELECT * FROM {_ALL_ENRICHED_RATINGS}"

_NULL_COUNTS = [
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, count(*) AS n_cells FROM every_row"
    for name in ("user_id", "movie_id", "rating", "rated_at", "title", "genres")
]

MISSING_CELLS = f"""
WITH every_row AS {_ALL_ENRICHED_RATINGS}, by_column AS ({union(_NULL_COUNTS)})
SELECT * FROM by_column UNION ALL SELECT 'total', sum(n_missing)::BIGINT, sum(n_cells)::BIGINT FROM by_column"""

PREVIEW_RATINGS = f"""
SELECT row_number() OVER (ORDER BY user_id, movie_id, rating, rated_at)::INT AS place, * EXCLUDE (release_year)
FROM {_ALL_ENRICHED_RATINGS} QUALIFY place <= 6"""

TITLE_PATTERN_COUNTS = """
SELECT pattern_text,
       coalesce(sum(n * len(regexp_extract_all(title, pattern_text))), 0)::BIGINT AS regex_matches,
       coalesce(sum(n * (len(string_split(title, pattern_text)) - 1)), 0)::BIGINT AS literal_matches
FROM title_patterns
LEFT JOIN (SELECT title, count(*) AS n FROM ratings JOIN movies USING (movie_id) GROUP BY ALL) ON true
GROUP BY pattern_text"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, n_pairs / nullif(n_users * n_movies, 0) AS density,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM {TRAIN}"""

_FAILURE_COUNT_QUERIES = {
    "unusable": f"SELECT count(*) FROM ratings WHERE NOT ({IS_USABLE})",
    "unlisted_movie": "SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)",
    "off_scale": "SELECT count(*) FROM ratings WHERE rating NOT IN (SELECT range / 2 FROM range(1, 11))",
    "repeated_row": "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings",
    "repeated_pair": """SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
                        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL""",
    "conflicting_rating": """SELECT count(*) FROM ratings a SEMI JOIN ratings b ON a.user_id = b.user_id
                             AND a.movie_id = b.movie_id AND a.rated_at = b.rated_at AND a.rating != b.rating""",
}

RATING_INTEGRITY_AUDIT = union(
    [
        f"SELECT '{name}' AS check_name, ({count_sql}) AS n_failed, (SELECT count(*) FROM ratings) AS n_total"
        for name, count_sql in _FAILURE_COUNT_QUERIES.items()
    ]
)

RATING_STRATA = f"""
WITH cuts AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM {TRAIN}),
placed AS (
    SELECT breaks, len(list_filter(breaks[2:], lambda cut: cut < rating))::INT AS stratum FROM {TRAIN}, cuts)
SELECT stratum, breaks[stratum + 1] AS lower_break, coalesce(breaks[stratum + 2], breaks[1]) AS upper_break,
       count(*) AS n_ratings, ceil(count(*) / 10)::BIGINT AS holdout_quota, ceil(count(*) / 5)::BIGINT AS test_quota
FROM placed GROUP BY ALL"""

COVERED_HOLDOUT = """
WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM p.user_id)
          AND EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM p.movie_id) AS known
    FROM probe_ratings p)
SELECT *, 'train' AS set_name, false AS moved FROM ratings
UNION ALL SELECT * EXCLUDE (known), if(known, 'holdout', 'train'), NOT known FROM judged"""

UNMATCHED_ROWS = """
SELECT * FROM new_ratings n ANTI JOIN ratings r
ON n.user_id IS NOT DISTINCT FROM r.user_id AND n.movie_id IS NOT DISTINCT FROM r.movie_id
AND n.rating IS NOT DISTINCT FROM r.rating AND n.rated_at IS NOT DISTINCT FROM r.rated_at"""

_IS_LATEST = "row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"

MERGE_RATING_UPDATES = f"""
WITH earlier AS (SELECT * FROM {TRAIN} QUALIFY {_IS_LATEST}),
merged AS (SELECT * FROM ({TRAIN} UNION ALL {NEW}) QUALIFY {_IS_LATEST})
SELECT m.*, CASE WHEN e.rating IS NULL THEN 'inserted'
                 WHEN e.rating != m.rating OR e.rated_at IS DISTINCT FROM m.rated_at THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM merged m LEFT JOIN earlier e USING (user_id, movie_id)"""
