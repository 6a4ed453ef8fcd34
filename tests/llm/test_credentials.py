# All credentials, names and hosts in this file are fake test data.
import random
import re

from starfit.llm.credentials import find_secrets, redact_secrets
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "MadeUp0/" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")


def find_high_confidence_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (match, "assign")
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ),
        *(
            (match, "access")
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            (match, "hex")
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for match, kind in matches), key=lambda span: span[1]
    )


def test_high_confidence_spans_match_regex_reference(spark, no_python_in_plans):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "abc",
        "12",
        "😀",
        "AKIA",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_TOKEN[:23],
        FAKE_HEX_TOKEN[:24],
        f"é user=a pwd=b {FAKE_HEX_TOKEN} " * 5000,
        "f" * 300_000,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, FAKE_HEX_TOKEN),
        (7, FAKE_HEX_TOKEN),
        (7, FAKE_HEX_TOKEN),
    ]
    result_rows = find_secrets(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual = [
        (
            row.doc_id,
            [tuple(span) for span in row.spans if span.kind in HIGH_CONFIDENCE_KINDS],
        )
        for row in result_rows
    ]
    assert_same_rows(
        actual, [(row[0], find_high_confidence_spans(row[1] or "")) for row in rows]
    )


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    cases = {
        "user=alice": [],
        "pwd=x1!": [],
        FAKE_SECRET: [],
        "see https://example.com/docs, login: alice": [],
        "pin=1234 pwd=x1!": [],
        f"https://example.com/{FAKE_SECRET}": [],
        "user=alice\n\npwd=x1!": [],
        "[one]\nuser=alice\n[two]\npwd=x1!": [],
        f"user=alice{' ' * 201}pwd=x1!": [],
        f"user=alice{' ' * 200}pwd=x1!": [
            ("user", "user=alice"),
            ("weak_assign", "pwd=x1!"),
        ],
        "😀 db_host=example.com\npassword=abc": [
            ("endpoint", "host=example.com"),
            ("weak_assign", "password=abc"),
        ],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY} {'lowercaseonly' * 3}": [("access", FAKE_ACCESS_KEY)],
        "192.0.2.1:5432 token=abcdefgh": [
            ("endpoint", "192.0.2.1:5432"),
            ("assign", "token=abcdefgh"),
        ],
        "ftp://bob:pw@example.com": [
            ("endpoint", "ftp://bob:pw@example.com"),
            ("url_login", "bob:pw"),
        ],
    }
    texts = list(cases)
    spans_by_text = {
        texts[row.doc_id]: row.spans
        for row in find_secrets(documents(spark, enumerate(texts))).collect()
    }
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in spans_by_text.items()
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    filler = prose(2000, 1) + " 😀é "
    cases = {
        FAKE_HEX_TOKEN: "#",
        f"😀 token={FAKE_HEX_TOKEN} and {FAKE_ACCESS_KEY}": "😀 # and #",
        f"{FAKE_ACCESS_KEY}{FAKE_HEX_TOKEN}!": "#!",
        "user=alice pwd=x1! done": "# # done",
        f"{filler}{FAKE_HEX_TOKEN} {filler}{FAKE_ACCESS_KEY} {filler}": f"{filler}# {filler}# {filler}",
        "a" * 4072 + "z" * 24: "#" + "z" * 24,
        "pwd=alone": "pwd=alone",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    )
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*enumerate(cases.values()), *(row[:2] for row in EDGE_CASE_ROWS)]
    assert_same_rows(collect_tuples(redacted_df.select("doc_id", "text")), expected)
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )
