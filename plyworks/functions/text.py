"""Text cleaning shared by dump parsing and request sanitization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode_line(raw: Column) -> Column:
    """Decode and trim a line, skipping the trim if both ends are visible ASCII characters."""
    starts_visible, ends_visible = (
        F.substring(raw, pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, decode_utf8(raw)).otherwise(
        strip(decode_utf8(raw))
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a pattern matches the whole text. Unlike `$`, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
