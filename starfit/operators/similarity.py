"""Exact cosine similarity between movies over their common users, without sampling.

This is a sparse matrix product, split into tiles of bounded cost. Rating pairs are never materialized as rows:
each tile receives packed lists and returns sums only for movie pairs that can still reach the minimum overlap.

* Each pair is aggregated under its less popular movie (the anchor); the other movie is the partner.
  The most popular movies therefore have very few partners.
* Long rating lists are split into segments, and expensive anchors are salted across several tiles.
* A pair with m common users still has at least one after any m - 1 users are removed. So up to m - 1 users
  who rated nearly everything can be deferred: excluded from the product, then added to the resulting pairs.
* Each list is replicated to many tiles, so it is shuffled compressed, as delta-encoded movie ranks and raw values.
  Offsets are subtracted after the shuffle, since they would make the low-cardinality values compress poorly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from starfit.functions.formulas import double
from starfit.operators.lookup import (
    Lookup,
    attach,
    join_around_shuffle,
    repartition_by_size,
)
from starfit.operators.parcels import seal, unseal
from starfit.operators.ranking import number_rows
from starfit.session import get_max_task_rows
from starfit.sources.scratch import checkpoint

# Processing one Spark row costs about as much as this many NumPy products.
_PRODUCTS_PER_ROW = 40
_TILES_PER_TASK = 8
_SUM_COLUMNS = ("n_common", "xy", "xx", "yy")
# `x` and `y` are the means of a pair's two sides; the sums of products are centred on them.
_TILE_SUMS_SCHEMA = "a BIGINT, b BIGINT, spread BOOLEAN, x DOUBLE, y DOUBLE, n_common BIGINT, xy DOUBLE, xx DOUBLE, yy DOUBLE"
# Per anchor: rank, value, partner count, salted flag, end-of-list flag. Per list: offset. Per partner: rank delta, value.
_PAYLOAD_DTYPES = (np.int32, float, np.int32, bool, bool, float, np.int32, float)

# Sums of squares below this are rounding error and are treated as zero.
_ZERO_TOLERANCE = 1e-24


def compute_cosine_similarities(
    ratings: DataFrame, min_common: int, movie_offsets: Lookup | None = None
) -> DataFrame:
    """Return `movie_id`, `other_movie_id`, `n_common` and `similarity` for each movie pair, in both directions.

    `ratings` holds one `value` per `user_id` and `movie_id`. Two optional offsets are subtracted first: the
    `user_offset` column, which must be constant per user, and the `movie_offset` in `movie_offsets`. Pairs need
    at least `min_common` common users and a non-zero value on both sides.
    """
    spark = ratings.sparkSession
    ratings = checkpoint(
        (
            ratings
            if "user_offset" in ratings.columns
            else ratings.withColumn("user_offset", lit(0.0))
        ),
        True,
    )
    is_heavy = f"degree > {get_max_task_rows(spark) // 50}"
    users = Lookup.of(
        ratings.groupBy("user_id").agg(expr("count(*) AS degree")),
        "user_id",
        n_cells="coalesce(sum(degree), 0)",
        work="coalesce(sum(pow(degree, 2)), 0)",
        usual=f"try_divide(sum(IF({is_heavy}, 0, pow(degree, 2))), sum(IF({is_heavy}, 0, degree)))",
    )
    deferred = _find_dominant_users(users, min_common - 1)
    not_deferred = " AND ".join(
        ["true", *(f"user_id != {user_id}L" for user_id in deferred)]
    )

    # Join exact degrees only for the few heavy users. Using a typical degree for the rest avoids shuffling the ratings.
    ratings = attach(
        ratings, Lookup.of(users.table.filter(is_heavy), "user_id").expecting("degree")
    )
    movie_stats = ratings.groupBy("movie_id").agg(
        expr("count(*) AS raters"),
        expr(
            f"sum(IF({not_deferred}, coalesce(degree, {double(users.totals['usual'])}), 0)) AS work"
        ),
        *(
            expr(f"max(IF(user_id = {u}L, value - user_offset, NULL)) AS late_{i}")
            for i, u in enumerate(deferred)
        ),
    )
    movie_stats = movie_stats.filter(f"raters >= {min_common}")
    if movie_offsets:
        movie_stats = attach(movie_stats, movie_offsets.one_to_one())
    else:
        movie_stats = movie_stats.withColumn("movie_offset", lit(0.0))
    ranked = number_rows(movie_stats, [desc("raters"), "movie_id"], "rank")
    ranked = ranked.withColumn("work", expr("least(work, double(raters) * rank)"))
    movies = (
        Lookup.of(ranked, "movie_id", work="coalesce(sum(work), 0)")
        .expecting("raters")
        .popular_by("raters")
    )

    tile_budget = get_max_task_rows(spark) * _PRODUCTS_PER_ROW
    n_cores = spark.sparkContext.defaultParallelism
    n_tiles = max(int(movies.totals["work"] // tile_budget) + 1, n_cores)
    n_tasks = max(n_tiles // _TILES_PER_TASK, n_cores)
    payloads = _build_tiles(
        ratings.filter(not_deferred),
        users.totals["n_cells"],
        movies,
        n_tiles,
        tile_budget,
    )
    tiles = payloads.withColumn("task", expr(f"int(tile % {n_tasks})")).repartitionById(
        n_tasks, "task"
    )
    min_count = min_common - len(deferred)
    sums = tiles.groupBy("task", "tile").applyInArrow(
        lambda tile: _sum_tile_products(tile, min_count), _TILE_SUMS_SCHEMA
    )
    return _finalize_similarities(checkpoint(sums), movies, len(deferred), min_common)


def _find_dominant_users(users: Lookup, max_users: int) -> list[int]:
    """Among the `max_users` most active users, find those who each generate more products than all users outside that set."""
    top_users = users.table.orderBy(desc("degree"), "user_id").take(max_users)
    remaining_work = users.totals["work"] - sum(user.degree**2 for user in top_users)
    return [user.user_id for user in top_users if user.degree**2 > remaining_work]


def _build_tiles(
    ratings: DataFrame, n_ratings: int, movies: Lookup, n_tiles: int, tile_budget: int
) -> DataFrame:
    """Build tile payloads, each holding a tile's anchors and their partners for a subset of users.

    A long rating list gets one `part` per pair of segments, with anchors from one and partners from the other.
    """
    entries = (
        ratings.selectExpr(
            "*",
            f"coalesce((degree - 1) DIV {get_max_task_rows(ratings.sparkSession)}, 0) + 1 AS n",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(movie_id), n) AS own",
            "explode(sequence(1 - n, n - 1)) AS step",
        )
        .selectExpr(
            "user_id",
            "IF(step >= 0, own * n + pmod(own + step, n), pmod(own + step, n) * n + own) AS part",
            "step",
            "movie_id",
            "double(value) AS value",
            "double(user_offset) AS user_offset",
        )
    )
    partitioned = join_around_shuffle(
        entries,
        [movies.select("rank", "work")],
        lambda df: repartition_by_size(df, n_ratings, "user_id", "part"),
    )
    n_salts_sql = f"(floor(work / {tile_budget}) + 1)"
    tile_sql = (
        f"pmod(xxhash64(rank, pmod(xxhash64(user_id, part), {n_salts_sql})), {n_tiles})"
    )
    tiled = partitioned.filter("rank IS NOT NULL").selectExpr(
        "user_id",
        "part",
        "int(rank) AS rank",
        "value",
        "user_offset",
        "step <= 0 AS is_partner",
        f"IF(step >= 0, {tile_sql}, -1) AS tile",
        f"{n_salts_sql} > 1 AS spread",
    )
    return tiled.mapInArrow(_build_tile_payloads, "tile BIGINT, parcel BINARY")


def _build_tile_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's lists into one payload per tile. An anchor's partners precede it in its sorted list."""
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("user_id", "part", "rank")]
    )
    user, part, rank, value, offset, is_partner, tile, is_salted = (
        column.to_numpy() for column in entries.columns
    )
    is_start = np.r_[True, (user[1:] != user[:-1]) | (part[1:] != part[:-1])]
    n_preceding = np.cumsum(is_partner) - is_partner
    list_start = n_preceding[is_start][np.cumsum(is_start) - 1]
    n_partners = (n_preceding - list_start).astype(np.int32)
    partner_values = value[is_partner]
    deltas = np.where(
        n_partners[is_partner] > 0,
        np.diff(rank[is_partner], prepend=0),
        rank[is_partner],
    ).astype(np.int32)

    anchors = np.flatnonzero((tile >= 0) & (n_partners > 0))
    anchors = anchors[np.argsort(tile[anchors], kind="stable")]
    tile_ids, tile_starts = np.unique(tile[anchors], return_index=True)
    for tile_id, idx in zip(tile_ids.tolist(), np.split(anchors, tile_starts[1:])):
        is_end = np.r_[np.diff(list_start[idx]) > 0, True]
        partners = _concat_ranges(list_start[idx[is_end]], n_partners[idx[is_end]])
        payload = seal(
            rank[idx],
            value[idx],
            n_partners[idx],
            is_salted[idx],
            is_end,
            offset[idx[is_end]],
            deltas[partners],
            partner_values[partners],
        )
        yield pa.record_batch(
            [pa.array([tile_id], pa.int64()), pa.array([payload], pa.binary())],
            ["tile", "parcel"],
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _sum_tile_products(tile: pa.Table, min_common: int) -> pa.Table:
    """Sum the products of each anchor with the more popular movies in its users' lists."""
    payloads = (
        unseal(payload.as_buffer(), *_PAYLOAD_DTYPES) for payload in tile["parcel"]
    )
    a, x, n_partners, is_salted, is_end, offsets, deltas, y = map(
        np.concatenate, zip(*payloads)
    )
    list_idx = np.cumsum(is_end) - is_end
    lengths = n_partners[is_end]
    starts = np.cumsum(lengths) - lengths
    b = np.cumsum(deltas)
    b -= np.repeat(b[starts] - deltas[starts], lengths)
    left = np.repeat(np.arange(len(a)), n_partners)
    right = _concat_ranges(starts[list_idx], n_partners)

    keys = np.repeat(a.astype(np.int64) << 32, n_partners) + b[right]
    order = np.argsort(keys)
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    counts = np.diff(key_starts, append=len(keys))
    mask = (counts >= min_common) | is_salted[left[order[key_starts]]]
    selected, first_idx, counts = (
        order[_concat_ranges(key_starts[mask], counts[mask])],
        order[key_starts[mask]],
        counts[mask],
    )
    pair_idx = np.repeat(np.arange(len(counts)), counts)
    offset = offsets[list_idx[left[selected]]]

    def sum_by_pair(terms: np.ndarray) -> np.ndarray:
        return np.bincount(pair_idx, terms, len(counts)).astype(float)

    def demean(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The second pass corrects rounding error in the first, so that an all-zero vector is still detected.
        means = sum_by_pair(values) / counts
        means += sum_by_pair(values - means[pair_idx]) / counts
        return means, values - means[pair_idx]

    (x_mean, x), (y_mean, y) = demean(x[left[selected]] - offset), demean(
        y[right[selected]] - offset
    )
    pairs = {
        "a": keys[first_idx] >> 32,
        "b": b[right[first_idx]],
        "spread": is_salted[left[first_idx]],
    }
    sums = dict(
        zip(
            _SUM_COLUMNS,
            [counts, sum_by_pair(x * y), sum_by_pair(x * x), sum_by_pair(y * y)],
        )
    )
    return pa.table({**pairs, "x": x_mean, "y": y_mean, **sums})


def _finalize_similarities(
    sums: DataFrame, movies: Lookup, n_deferred: int, min_common: int
) -> DataFrame:
    """Subtract movie offsets, merge salted partial sums, add deferred users' products and compute cosine similarity."""
    deferred_idx = range(n_deferred)
    keys = [f"{side}_{name}" for side in "ab" for name in ("id", *deferred_idx)]
    x, y = "(x - a_offset)", "(y - b_offset)"
    adjusted = (
        f"{name} + n_common * {p} * {q} AS {name}"
        for name, p, q in (("xy", x, y), ("xx", x, x), ("yy", y, y))
    )
    partials = _join_movie_stats(sums, movies, n_deferred).selectExpr(
        "spread", *keys, "n_common", *adjusted
    )
    merged = (
        partials.filter("spread")
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS))
    )
    terms = {
        "n_common": "1",
        "xy": "a_{0} * b_{0}",
        "xx": "a_{0} * a_{0}",
        "yy": "b_{0} * b_{0}",
    }
    total_exprs = (
        " + ".join(
            [name, *(f"nvl2(a_{i} + b_{i}, {term.format(i)}, 0)" for i in deferred_idx)]
        )
        + f" AS {name}"
        for name, term in terms.items()
    )
    return (
        merged.unionByName(partials.filter("NOT spread").drop("spread"))
        .selectExpr("a_id", "b_id", *total_exprs)
        .filter(f"n_common >= {min_common} AND least(xx, yy) > {_ZERO_TOLERANCE}")
        .selectExpr(
            "stack(2, a_id, b_id, b_id, a_id) AS (movie_id, other_movie_id)",
            "n_common",
            "xy / sqrt(xx * yy) AS similarity",
        )
    )


def _join_movie_stats(pairs: DataFrame, movies: Lookup, n_deferred: int) -> DataFrame:
    """Join each side's ID, offset and deferred values. Most pairs need only the popular movies, which are broadcast."""

    def join_both_sides(df: DataFrame, lookup: Lookup) -> DataFrame:
        for side in "ab":
            deferred = (
                f"late_{i} - movie_offset AS {side}_{i}" for i in range(n_deferred)
            )
            stats = lookup.rekeyed(
                {side: "rank"},
                f"movie_id AS {side}_id",
                f"movie_offset AS {side}_offset",
                *deferred,
            )
            df = attach(df, stats.meeting(pairs))
        return df

    if movies.is_small:
        return join_both_sides(pairs, movies)
    top_movies = Lookup.of(
        movies.table.filter(f"rank <= {movies.broadcast_rows}"), "movie_id"
    )
    is_popular = col("a") <= top_movies.n_rows
    return join_both_sides(pairs.filter(is_popular), top_movies).union(
        join_both_sides(pairs.filter(~is_popular), movies)
    )
