"""Column expressions for access-log lines: first-octet prefix and blocklist test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The built-in blocklist: first-octet texts whose log lines are kept. They are
# strings and compare as exact strings ('010' and ' 10' are not '10').
DEFAULT_BLOCKLIST = (
    "10", "11", "12", "13", "14", "15", "16", "91", "92",
    "112", "126", "163", "194", "198", "212", "224",
)


def ip_prefix(line: Column | str) -> Column:
    """The first-octet text of a log line, without any address validation.

    The first token is the text before the first space (the whole line if there
    is none), and the prefix is that token's text before its first dot. A null
    line, a non-empty line of only spaces, or a non-empty first token of only
    dots has no prefix (null). An empty line or a leading space gives ''.
    """
    c = F.col(line) if isinstance(line, str) else line
    token = F.substring_index(c, " ", 1)
    prefix = F.substring_index(token, ".", 1)
    only_spaces = (c != "") & (F.trim(c) == "")
    only_dots = (token != "") & (F.replace(token, F.lit(".")) == "")
    no_prefix = only_spaces | only_dots
    return F.when(no_prefix, F.lit(None).cast("string")).otherwise(prefix)


def ip_prefix_of_bytes(value: Column | str) -> Column:
    """:func:`ip_prefix` of a UTF-8 payload, decoding only the prefix.

    Equal to ``ip_prefix(decode_utf8(value))``: an ill-formed UTF-8 sequence
    never swallows an ASCII space or dot, so the token and prefix boundaries
    are the same in the raw bytes, and decoding a prefix that ends before one
    of those bytes gives the same text as cutting the decoded line. Only the
    few prefix bytes are validated instead of the whole line.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(ip_prefix(c.cast("string")))


def on_blocklist(prefix: Column | str, entries=DEFAULT_BLOCKLIST) -> Column:
    """True when the prefix equals one of a fixed list of entries exactly."""
    c = F.col(prefix) if isinstance(prefix, str) else prefix
    return c.isin(list(entries))
