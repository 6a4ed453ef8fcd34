"""Parse numbers from untrusted strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# In Java regexes, \s and \d match ASCII only. Possessive quantifiers keep matching linear on long malformed input.
_DECIMAL_PATTERN = r"r'^\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z'"


def parse_real(text: str) -> Column:
    """Parse column `text` as a finite double. Accepts a sign, fraction, exponent and surrounding whitespace."""
    value = f"try_cast({text} AS DOUBLE)"
    return expr(
        f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} AND abs({value}) < double('inf') THEN {value} END"
    )


def parse_whole(text: str) -> Column:
    """Parse column `text` as a long, truncating toward zero. Returns null outside the signed 64-bit range.

    The decimal point is shifted with string operations, since a double would lose precision for ids above 2^53.
    This rare slow path is wrapped in a lambda. Inlining it would make the generated method too large for the JVM
    to compile, which would slow down every ordinary row.
    """
    integer_part = r"regexp_extract(number, r'^\s*[+-]?(\d*)', 1)"
    fraction = r"regexp_extract(number, r'\.(\d*)', 1)"
    exponent = (
        r"coalesce(try_cast(regexp_extract(number, r'[eE]([+-]?\d+)', 1) AS DOUBLE), 0)"
    )
    sign = r"regexp_extract(number, r'^\s*(-?)', 1)"
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    n_integer_digits = f"(length({digits}) - length({fraction}) + {exponent})"
    truncated = f"""
        CASE WHEN {digits} = '' OR {n_integer_digits} <= 0 THEN 0L
             WHEN {n_integer_digits} <= 19 THEN try_cast({sign} || rpad({digits}, int({n_integer_digits}), '0') AS BIGINT)
        END"""
    return expr(rf"""
        CASE WHEN {text} RLIKE r'^\d{{1,18}}\z' THEN try_cast({text} AS BIGINT)
             WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN transform(array({text}), number -> {truncated})[0]
        END""")
