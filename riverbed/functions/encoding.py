"""Column expressions for record serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(col: Column | str) -> Column:
    """A bigint as 8 bytes, big-endian two's complement (258 -> 00..01 02).

    ``hex`` of a bigint prints its unsigned 64-bit form, so padding to 16 hex
    digits and decoding gives the wire bytes; a plain cast to binary would fail
    under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """Inverse of :func:`long_to_bytes` for 8-byte values."""
    c = F.col(col) if isinstance(col, str) else col
    # A negative target base makes conv read the 64 bits as two's complement.
    return F.conv(F.hex(c), 16, -10).cast("bigint")


def utf8_bytes(col: Column | str) -> Column:
    """A string as its UTF-8 bytes; null stays null and '' gives empty bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")
