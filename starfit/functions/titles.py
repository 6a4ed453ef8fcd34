"""Extract features from movie titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starfit.functions.formulas import literal


def release_year(title_col: str = "title") -> Column:
    """Parse the year from the four characters before the title's last character, or return null.

    Extraction is purely positional: 'Kiln (1995)' returns 1995, 'Kiln (1995) ' returns null and '3170' returns 317.
    """
    return expr(
        rf"int(nullif(regexp_extract(right({title_col}, 5), r'(?s)^\s*([+-]?\d+)\s*.\z', 1), ''))"
    )


def count_matches(text_col: str, pattern: str) -> str:
    """Return SQL that counts non-overlapping, case-sensitive regex matches in `text_col`."""
    # (?d) makes the line feed the only line terminator, as in most regex dialects other than Java's.
    return f"regexp_count({text_col}, {literal(f'(?d){pattern}')})"


def count_occurrences(text_col: str, substring: str) -> str:
    """Return SQL that counts non-overlapping occurrences of a non-empty literal substring in `text_col`."""
    return f"((length({text_col}) - length(replace({text_col}, {literal(substring)}, ''))) DIV {len(substring)})"
