"""Chat transcripts as training windows of bounded length.

Prefix sums of turn sizes decide where windows begin, always between turns. Every
window repeats the conversation's system turn and a limited stretch of the turns
before it as context. The loss mask names the assistant texts to learn from; what a
window only repeats is never in its mask, so each assistant text is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 256
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Double the bar after each ``<``, so that no text can spell a control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def estimated_tokens(text: Column) -> Column:
    """Tokens of a turn, its control strings included, at four bytes each."""
    return F.ceil(F.octet_length(text) / 4) + 6


def format_conversations(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    tokens=estimated_tokens,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as windows of about ``budget`` tokens at most.

    Turns are ordered by turn number, then role, then text, and all rows count, also
    repeated ones; null roles and texts are empty, and rows without a conversation id
    form one conversation. A turn is never cut: one that fills more than half of the
    room beside the context stands alone in its window, however long it is.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (how many leading
    turns are context from earlier windows) and ``loss``, the start and end of each
    target in ``text``, in code points.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    clean = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sized = clean.withColumn("size", tokens(F.col("text")))
    sized = sized.withColumn("n", F.row_number().over(order)).withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    system = (F.col("n") == 1) & (F.col("role") == "system")
    held = F.max(F.when(system, F.col("size")).otherwise(0)).over(whole)
    room = F.greatest(((F.lit(budget - history) - held) / 2).cast("long"), F.lit(budget // 8))
    placed = sized.withColumn("slot", F.floor(F.col("start") / room)).withColumn("alone", (F.col("size") > room) & ~system)
    opens = (F.col("slot") != F.lag("slot").over(order)) | F.col("alone") | F.lag("alone").over(order)
    opens = F.when((F.col("n") > 1) & opens, 1).otherwise(0)
    placed = placed.withColumn("opens", opens).withColumn("window", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.max(F.col("start") + F.col("size")).over(Window.partitionBy("conv_id", "window"))
    last = F.max("window").over(whole)

    again = F.when(system & (last > 0), F.sequence(F.lit(1), last))
    again = again.when((F.col("window") < last) & (end - F.col("start") <= history), F.array(F.col("window") + 1))
    copies = placed.select("*", F.concat(F.array("window"), F.coalesce(again, F.array().cast("array<long>"))).alias("windows"))
    copies = copies.select("conv_id", "n", "role", "text", F.col("window").alias("own"), F.explode("windows").alias("window"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    new = F.col("own") == F.col("window")
    piece = F.struct(
        "n",
        F.concat(head, body, F.lit(END)).alias("text"),
        F.length(head).alias("skip"),
        F.length(body).alias("length"),
        new.alias("new"),
        (new & (F.col("role") == "assistant")).alias("learn"),
    )
    windows = copies.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    lengths = F.transform("pieces", lambda p: F.length(p["text"]))

    def target(piece: Column, at: Column) -> Column:
        begin = F.aggregate(F.slice("lengths", F.lit(1), at), F.lit(0), lambda a, b: a + b) + piece["skip"]
        return F.when(piece["learn"], F.struct(begin.alias("start"), (begin + piece["length"]).alias("end")))

    return windows.withColumn("lengths", lengths).select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("repeated"),
        F.filter(F.transform("pieces", target), lambda x: x.isNotNull()).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows.

    Returns per conversation ``n_turns``, ``turns`` (role, newline, text, newline of each
    turn, in order) and ``learned`` (all text under the loss mask), both unescaped, and
    ``formatted_chars``.
    """
    pieces = F.split("text", r"<\|end\|>")
    pieces = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn(piece: Column) -> Column:
        at = F.locate(TEXT, piece)
        role = F.substr(piece, F.lit(len(TURN) + 1), at - 1 - len(TURN))
        return F.concat(unescape(role), F.lit("\n"), unescape(F.substr(piece, at + len(TEXT))), F.lit("\n"))

    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select(
        "conv_id",
        F.struct("window", F.array_join(F.transform(pieces, turn), "").alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"),
        F.size(pieces).alias("n"),
        F.length("text").alias("chars"),
    )
    grouped = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    return grouped.select(
        "conv_id",
        "n_turns",
        F.array_join("parts.turns", "").alias("turns"),
        F.array_join("parts.learned", "").alias("learned"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each one as read back from its windows."""
    return read_windows(format_conversations(turns)).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
