"""Text expressions with Unicode-aware whitespace handling and full-string regex matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's `trim` only removes the ASCII space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace.

    Nearly all text begins and ends with a visible ASCII byte. Checking for this fast path is several
    times cheaper than trimming by a set of characters.
    """
    text = F.col(text) if isinstance(text, str) else text
    first_visible, last_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(first_visible & last_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return F.coalesce(strip(text) == "", F.lit(True))


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Null text returns false, so the result is never null."""
    return F.coalesce(F.rlike(text, F.lit(anchor_pattern(pattern))), F.lit(False))


def normalize_text(text: Column | str) -> Column:
    """Trim the text, collapse whitespace to single spaces and uppercase ASCII letters."""
    collapsed = F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))
    return F.translate(collapsed, string.ascii_lowercase, string.ascii_uppercase)


def trigrams(text: Column | str) -> Column:
    """Extract the distinct trigrams (three consecutive code points) in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))
