"""Set phrases, and words whose use changes from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.traffic import MICROS_PER_DAY
from riverbed.operators.words import with_tokens


def phrase_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """(first, second, count): how often two words follow each other directly within a text."""
    tokens = with_tokens(texts, text_col).select(F.filter("tokens", lambda t: t != "").alias("tokens"))
    follow = F.slice("tokens", F.lit(2), F.greatest(F.size("tokens") - 1, F.lit(0)))
    pairs = F.zip_with("tokens", follow, lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    found = tokens.select(F.explode_outer(pairs).alias("pair")).select("pair.*").where("second is not null")
    return found.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def phrases(counts: DataFrame) -> DataFrame:
    """(first, second, count, lift): how much more often each pair of words occurs than by chance.

    ``counts`` comes from :func:`phrase_counts` and is read several times, so it should be
    stored or checkpointed. A lift of 1 is chance.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    begins = counts.groupBy("first").agg(F.sum("count").cast("double").alias("begins"))
    ends = counts.groupBy("second").agg(F.sum("count").cast("double").alias("ends"))
    lift = F.col("count").cast("double") * float(total) / (F.col("begins") * F.col("ends"))
    return counts.join(begins, "first").join(ends, "second").select("first", "second", "count", lift.alias("lift"))


def trending_words(records: DataFrame, text_col: str, time_col: str) -> DataFrame:
    """(day, word, count, previous, trend): each day's words compared with the day before.

    A day counts if it and the calendar day before (UTC) both have a word. A trend above
    1 means that the word's share rises; words that only one of both days has are there too.
    """
    day = F.floor(F.unix_micros(time_col) / MICROS_PER_DAY).cast("int").alias("day")
    tokens = with_tokens(records.withColumn("__day", day), text_col, ["__day"])
    found = tokens.select(F.col("__day").alias("day"), F.explode_outer("tokens").alias("word")).where("word != '' and day is not null")
    counts = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    entry = lambda day, now, before: F.struct(day.alias("day"), now.alias("count"), before.alias("previous"))
    both = F.array(entry(F.col("day"), F.col("n"), none), entry(F.col("day") + 1, none, F.col("n")))
    compared = counts.select("word", F.explode(both).alias("e")).groupBy("e.day", "word").agg(F.sum("e.count").alias("count"), F.sum("e.previous").alias("previous"))
    days = counts.groupBy("day").agg(F.sum("n").cast("double").alias("total"))  # a row per day
    before = days.select((F.col("day") + 1).alias("day"), F.col("total").alias("total_before"))
    compared = compared.join(F.broadcast(days.join(before, "day")), "day")
    expected = F.col("previous").cast("double") * F.col("total") / F.col("total_before")
    trend = (F.col("count") + 1).cast("double") / (expected + 1)
    return compared.select(F.date_from_unix_date("day").alias("day"), "word", "count", "previous", trend.alias("trend"))
