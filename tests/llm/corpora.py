"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re

from starfit.sources.scratch import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Null, blank and short texts, null ids and sources, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", "web", 0),
    (9003, " \t\r\n\x0b\x0c ", "en", None, 7),
    (9004, "one", None, "web", 3),
    (9005, "Ünï cödé 😀 é 中文 end", "zh", "😀", None),
    (None, "a row without any id of its own", "en", "web", 31),
    (9006, "this row comes twice in a row", "en", "books", 29),
    (9006, "this row comes twice in a row", "en", "books", 29),
    (9007, "two texts share this id", "en", "books", 23),
    (9007, "and here is the other of them", "de", "web", 29),
    (-(2**63), "the lowest id", "en", "", 13),
    (2**63 - 1, "the highest id", "en", "", 14),
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "node",
    "label",
    "size",
    "spans",
    "place",
    "first",
    "weight",
    "Shard",
    "slot",
    "text_key",
    "score",
    "n_tokens",
    "removed_chars",
    "owner",
    "block",
    "stratum",
    "_salt",
    "odd.name",
)


def prose(n_words, seed):
    """Generate a text of `n_words` random, mostly distinct words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfghklmnprstvaeiou", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def perturb_text(text, n_edits, seed):
    """Return `text` with randomly chosen words replaced or deleted."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["", "x", "y", f"z{seed}"])
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from tuples, filling in defaults for any omitted fields after the text."""
    padded_rows = [(*row, *(None, None, "en", "web", None)[len(row) :]) for row in rows]
    return literal_table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component. `edges` are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
