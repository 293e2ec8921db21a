"""Text widths measured in UTF-8 bytes.

Landing tables declare text widths in bytes. A value longer than its width is cut to the
longest prefix of whole characters that fits, so a multi-byte character is never split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTF-8 character takes at most four bytes, so the longest valid prefix of at most n bytes
# ends at byte n, n-1, n-2 or n-3.
_MAX_CHAR_BYTES = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def cut_to_bytes(c: Column | str, width: int) -> Column:
    """Cut a string to at most ``width`` UTF-8 bytes without splitting a character.

    Values that already fit are returned as they are; only longer ones pay for the cut.
    A byte prefix of valid UTF-8 is valid exactly when it ends on a character boundary,
    so the first valid prefix among the last four byte positions is the answer.
    """
    if width < 0:
        raise ValueError("width must be >= 0")
    s = _col(c)
    raw = s.cast("binary")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, k).cast("string"))
        for k in range(width, max(width - _MAX_CHAR_BYTES, -1), -1)
    ]
    return F.when(s.isNull() | (F.octet_length(s) <= width), s).otherwise(F.coalesce(*candidates, F.lit("")))


def over_width(c: Column | str, width: int) -> Column:
    """True where a value is longer than ``width`` bytes (a strict load rejects it)."""
    return F.octet_length(_col(c)) > width
