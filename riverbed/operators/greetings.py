"""Greeting operators: prefix each user name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.sources.topics import unique_records

GREETING = "Hello, "
PROCESSOR_GREETING = "Processor) Hello, "


def greeting(name: Column | str, prefix: str = GREETING) -> Column:
    """``prefix`` followed by the name exactly as given; a null name reads 'null'."""
    c = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(prefix), F.coalesce(c, F.lit("null")))


def greet_users(raw: DataFrame, prefix: str = GREETING) -> DataFrame:
    """(partition, offset, greeting) for every user-name record of a raw topic."""
    records = unique_records(raw, columns=("value",))
    return records.select("partition", "offset", greeting("value", prefix).alias("greeting"))


def greet_names(df: DataFrame, key_col: str, name_col: str, prefix: str = GREETING) -> DataFrame:
    """(key, greeting) for every row of a table of names."""
    return df.select(key_col, greeting(name_col, prefix).alias("greeting"))
