"""Detect and redact secrets, including multi-part credentials.

Some strings are secrets in any context. Others, such as a username, a short password or a host, only grant
access in combination. These *weak* candidates are reported only if an interval join finds a complementary
match nearby and in the same scope, which is a paragraph or a `[section]` of the text.
The module uses only DataFrame operations, and detection shuffles only match positions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    zip_with,
)

from starfit.llm.columns import replace_spans, document_id, text_or_empty
from starfit.llm.tables import stored, materialize_with_cleanup


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule: the leftmost non-overlapping matches of `pattern`, filtered by the `accept` regex."""

    name: str
    role: str
    pattern: str
    accept: str = ""
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"
)
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_ANY_VALUE = r"""[^\s"',;]+"""
_NAME_START = r"(?<![A-Za-z0-9])"
_SECRET_NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api)?key|auth)"
_USER_NAMES = r"(?i:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id)"
_HOST_NAMES = r"(?i:host(?:name)?|server|endpoint)"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"{_SECRET_ASSIGNMENT}{_VALUE_CHAR}+",
        accept=rf"\A{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
    ),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", r"[0-9a-f]{24,}"),
    CredentialPattern(
        "weak_assign",
        "secret",
        rf"{_NAME_START}{_SECRET_NAMES}{_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
        accept=rf"\A(?!{_SECRET_ASSIGNMENT}{_VALUE_CHAR}{{6,}}+\z)",
        weak=True,
    ),
    CredentialPattern(
        "opaque",
        "secret",
        r"[A-Za-z0-9+/]{32,}={0,2}",
        accept=r"\A(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPattern(
        "url_login", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", weak=True
    ),
    CredentialPattern(
        "user",
        "identifier",
        rf"{_NAME_START}{_USER_NAMES}{_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
        weak=True,
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        rf"{_NAME_START}(?:(?:[a-z][a-z0-9+]{{1,15}}://|{_HOST_NAMES}{_ASSIGNMENT_OPERATOR}){_ANY_VALUE}"
        r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5})",
        weak=True,
    ),
)
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}+\])"
)

# Find 20 consecutive base64 characters in a single scan. Java matches explicit character lists faster than ranges.
_BASE64_CHARS = f"{string.ascii_letters}{string.digits}+/"
_LONG_BASE64_PATTERN = (
    rf"\A(?:[{_BASE64_CHARS}]{{0,19}}+[^{_BASE64_CHARS}])*+[{_BASE64_CHARS}]{{20}}"
)
_EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>)"


def find_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`) sorted by start, for each input row.

    Offsets are in code points, and `end` is exclusive. A weak secret is reported if an identifier or endpoint is
    within reach: in the same scope and at most `max_distance` characters away. A weak identifier or endpoint
    likewise requires a nearby secret. Spans depend only on the text; null or empty text has no spans.
    """
    docs_with_spans = docs.select(document_id(), _text_digest()).join(
        _find_secret_spans(docs, max_distance), "digest", "left"
    )
    return docs_with_spans.selectExpr(
        "doc_id", f"nvl(spans, {_EMPTY_SPANS_SQL}) AS spans"
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Return all rows, replacing each run of adjacent or overlapping `find_secrets` spans with `placeholder`.

    Texts with no spans, including nulls, are unchanged. Only texts that may contain a secret are shuffled.
    """
    candidates = docs.filter(_may_contain_secret()).select(
        struct("*").alias("row"), _text_digest()
    )
    redacted_row = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"), placeholder)
    )
    redacted_docs = (
        candidates.join(_find_secret_spans(docs, max_distance), "digest", "left")
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~_may_contain_secret()).union(redacted_docs)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _may_contain_secret() -> Column:
    """Return a cheap prefilter that passes every text with a secret or access key. No other text can have spans."""
    text = text_or_empty()
    has_separator = text.contains("=") | text.contains(":")
    return text.rlike(_LONG_BASE64_PATTERN) | (
        has_separator
        & text.rlike(rf"{_SECRET_NAMES}{_ASSIGNMENT_OPERATOR}|://[^\s/@]++@")
    )


def _find_secret_spans(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return `spans` keyed by text `digest`, omitting texts with no spans."""
    if max_distance < 1:
        raise ValueError("The reach must be positive.")

    def build_spans() -> DataFrame:
        matches = stored(_find_candidate_matches(docs))
        confirmed_matches = matches.filter("NOT weak").unionByName(
            _find_paired_matches(matches, max_distance)
        )
        sorted_spans = sort_array(collect_set(struct("start", "number", "end")))
        rule_names = lit([rule.name for rule in CREDENTIAL_PATTERNS])

        def label_span(span: Column) -> Column:
            return struct(
                rule_names[span["number"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return confirmed_matches.groupBy("digest").agg(
            transform(sorted_spans, label_span).alias("spans")
        )

    return materialize_with_cleanup(docs.sparkSession, build_spans)


def _find_candidate_matches(docs: DataFrame) -> DataFrame:
    """Return the accepted matches in each distinct text, with their offsets and scope index."""
    rules = (*CREDENTIAL_PATTERNS, _SCOPE_BREAK)
    text = text_or_empty()

    # Spark does not return match offsets, so derive them from a running sum of match and gap lengths.
    def extract_match_lengths(rule_index: int, rule: CredentialPattern) -> Column:
        return zip_with(
            regexp_extract_all(text, lit(rule.pattern), 0),
            split(text, rule.pattern),
            lambda match, gap: struct(
                lit(rule_index).alias("number"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                match.rlike(rule.accept).alias("accepted"),
            ),
        )

    match_lengths = concat(
        *(
            extract_match_lengths(rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
    )
    matches_per_doc = docs.filter(_may_contain_secret()).select(
        _text_digest(), match_lengths.alias("steps")
    )
    matches = matches_per_doc.select("digest", posexplode_outer("steps")).select(
        "digest", "pos", "col.*"
    )
    with_offsets = (
        matches.filter("length IS NOT NULL")
        .distinct()
        .repartition("digest")
        .selectExpr(
            "*",
            "int(sum(gap + length) OVER (PARTITION BY digest, number ORDER BY pos)) AS end",
        )
    )
    with_scopes = with_offsets.filter("accepted").select(
        "digest",
        "number",
        expr("end - length AS start"),
        "end",
        lit([rule.role for rule in rules])[col("number")].alias("role"),
        lit([rule.weak for rule in rules])[col("number")].alias("weak"),
        expr(
            f"count_if(number = {len(CREDENTIAL_PATTERNS)}) OVER (PARTITION BY digest ORDER BY end - length) AS scope"
        ),
    )
    return with_scopes.filter("role != 'break'")


def _find_paired_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches that have a complementary match in the same scope within `max_distance` characters.

    The interval join is keyed on bins of `max_distance` characters, so only nearby matches are compared, even in
    a text with many matches.
    """
    binned_weak_matches = matches.filter("weak").selectExpr(
        "*",
        f"explode(sequence((start - {max_distance}) DIV {max_distance}, (end + {max_distance}) DIV {max_distance})) AS stretch",
    )
    binned_matches = matches.selectExpr(
        "*",
        f"explode(sequence(start DIV {max_distance}, end DIV {max_distance})) AS stretch",
    )
    distance = "greatest(part.start, other.start) - least(part.end, other.end)"
    # Exclude overlapping matches so a string cannot confirm itself. URL logins are exempt, as they overlap their URL.
    url_login_index = [rule.name for rule in CREDENTIAL_PATTERNS].index("url_login")
    join_condition = (
        "part.digest = other.digest AND part.scope = other.scope AND part.stretch = other.stretch"
        " AND (part.role = 'secret') != (other.role = 'secret')"
        f" AND {distance} <= {max_distance} AND ({distance} >= 0 OR {url_login_index} IN (part.number, other.number))"
    )
    return (
        binned_weak_matches.alias("part")
        .join(binned_matches.alias("other"), expr(join_condition), "left_semi")
        .drop("stretch")
    )
