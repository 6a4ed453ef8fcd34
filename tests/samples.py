"""Small test datasets. All rows are synthetic, including the malformed lines."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RATINGS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "movie_id": pa.int64(),
        "rating": pa.float64(),
        "rated_at": pa.int64(),
    }
)
_LINES_SCHEMA = pa.schema({"raw_line": pa.string()})
SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "probe_ratings": _RATINGS_SCHEMA,
    "new_ratings": _RATINGS_SCHEMA,
    "movies": pa.schema(
        {"movie_id": pa.int64(), "title": pa.string(), "genres": pa.string()}
    ),
    "rating_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "title_patterns": pa.schema({"pattern_text": pa.string()}),
}

LONG_MAX = 2**63 - 1
HOT_USER, HOT_MOVIE = 3, 7

# Small enough to compute expected results as exact fractions. User 5 and movie 40 are unseen in training.
TINY_MOVIES = [
    (10, "Alpha (1995)", "A|B"),
    (20, "Beta (2001)", "A|B"),
    (30, "Gamma (1995)", "C"),
    (40, "Delta (2001)", "C"),
]
TINY_TRAIN = [
    (1, 10, 5),
    (1, 20, 4),
    (2, 10, 4),
    (2, 30, 2),
    (3, 10, 4.5),
    (3, 20, 3),
    (3, 30, 1.5),
    (4, 20, 4),
]
TINY_TEST = [(1, 30, 3), (2, 20, 3.5), (4, 10, 4.5), (5, 10, 4), (1, 40, 2)]

_EDGE_CASE_TITLES = [
    None,
    "",
    "3170",
    "Kiln (1995) ",
    '"Great" Cats, The (1998)',
    "Fern\\Gully: 🎬 (2003)",
    "Ba 1 9)",
    "x(-12 )",
]
_GENRES = [None, "", "A|B", "B|A", "a|b", "A|B ", "Drama", "Émigré", "🎬", "～"]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -604_801,
    4_102_444_800,
    253_402_300_799,
    253_402_300_800,
    1_356_998_399,
    1_356_998_400,
]
_EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::time",
    " 5 ::\t7 :: 4.5 :: 1400000000 ",
    "5.9::+007::.5::1.5e9::web",
    "5::7",
    "5::7::3",
    "5:::7::3::1",
    '"5::7::3::1"',
    "5::7::3,5::1",
    "5::7::NaN::1",
    "5::7::1e999::1",
    "5::99999999999999999999::3::1",
    "::::::",
]
_EDGE_CASE_MOVIE_LINES = [
    "",
    "movie::title::genres",
    " 2 ::Twice (1990)::Drama",
    "4.0::Again",
    "5::A::B (1999)::C",
    "::x::y",
    "6",
]


def make_edge_case_ratings(rng, n_ratings, user_ids, movie_ids):
    """Generate ratings with known biases, skewed user and movie keys, duplicates, conflicts, nulls and bad timestamps."""
    rows = []
    for _ in range(n_ratings):
        user = HOT_USER if rng.random() < 0.2 else rng.choice(user_ids)
        movie = HOT_MOVIE if rng.random() < 0.3 else rng.choice(movie_ids)
        rating = min(max(round(rng.gauss(5 + movie % 3 + user % 2, 1.5)), 1), 10) / 2
        rated_at = rng.choice(
            _EDGE_CASE_TIMESTAMPS
            if rng.random() < 0.05
            else range(13 * 10**8, 14 * 10**8)
        )
        row = [
            user,
            movie,
            rng.choice([-1.0, 0.0, 3.25, 10.0]) if rng.random() < 0.02 else rating,
            rated_at,
        ]
        if rng.random() < 0.06:
            row[rng.randrange(4)] = None
        rows.append(tuple(row))
    conflicts = [(user, movie, 1.0, rated_at) for user, movie, _, rated_at in rows[:10]]
    return (
        rows
        + conflicts
        + rows[10:30]
        + [(HOT_USER, HOT_MOVIE, 4.0, 1_350_000_000)] * (n_ratings // 5)
        + [(None,) * 4] * 2
    )


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    user_ids = [-4, 2**33, LONG_MAX, *range(45)]
    movie_ids = [-9, 0, 2**40, LONG_MAX, *range(1, 36)]
    titles = [
        *_EDGE_CASE_TITLES,
        *(f"Banana Lantern {i % 7} ({1985 + i * 7 % 23})" for i in range(30)),
    ]
    movies = [
        (movie, title, rng.choice(_GENRES))
        for movie, title in zip([*movie_ids[:-3], 900], titles)
    ]
    disconnected_ratings = [
        (500 + i // 2, 600 + (i + 1) // 2, 3.0, 1) for i in range(9)
    ]
    ratings = (
        make_edge_case_ratings(rng, 700, user_ids, movie_ids) + disconnected_ratings
    )
    replays_and_updates = ratings[:25] + [
        (user, movie, 2.5, rated_at and rated_at + 5)
        for user, movie, _, rated_at in ratings[25:60]
    ]

    def format_line(fields):
        return "::".join("" if field is None else str(field) for field in fields)

    raw_ratings = make_edge_case_ratings(
        rng, 500, [*user_ids, *range(100, 160)], movie_ids
    )
    return {
        "ratings": ratings,
        "probe_ratings": make_edge_case_ratings(
            rng, 250, [*user_ids, 70, 71], [*movie_ids, 900, 901]
        ),
        "new_ratings": make_edge_case_ratings(
            rng, 200, [*user_ids, 71, 72], [*movie_ids, 900, 902]
        )
        + replays_and_updates,
        "movies": movies,
        "rating_lines": [
            (text,)
            for text in [*map(format_line, raw_ratings), *_EDGE_CASE_RATING_LINES]
        ],
        "movie_lines": [
            (text,)
            for text in [
                *map(format_line, movies),
                format_line(movies[12]),
                *_EDGE_CASE_MOVIE_LINES,
            ]
        ],
        "title_patterns": [
            ("ana",),
            ("Kiln (1995)",),
            (r"\(199[0-9]\)$",),
            ("^Ba|Cats",),
            ("🎬 .",),
            ("it's \\${2}",),
        ],
    }


def write_table(path, name, rows):
    schema = SCHEMAS[name]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(data_dir, tables, n_files=3):
    """Write each table as a directory of Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        for part in range(n_files):
            write_table(
                Path(data_dir) / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::n_files],
            )
    return str(data_dir)
