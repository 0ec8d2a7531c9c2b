"""Who sends the traffic of an access log, and which pages get it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.iplog import on_blocklist

_NUMBER = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4 = rf"\A{_NUMBER}(?:\.{_NUMBER}){{3}}\z"
MICROS_PER_DAY = 86_400_000_000
#: Seconds of one client's records that a task counts at a time.
BURST_BLOCK = 600


def network_traffic(records: DataFrame) -> DataFrame:
    """Requests and clients of every /8, /16 and /24 network: (network, bits, requests, clients, share, blocked).

    ``records`` has ``client``, one row per request; only IPv4 addresses without leading
    zeros count. ``share`` is the part of the requests of the network that contains this
    one, or of all requests. Requests are added up per client first, so a busy client is one row.
    """
    clients = records.where(F.regexp_like("client", F.lit(_IPV4))).groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    level = F.explode(F.array(*map(F.lit, range(4)))).alias("numbers")
    first = lambda address, count: F.array_join(F.slice(F.split(address, r"\."), F.lit(1), count), ".")
    network = first("client", F.col("numbers"))
    networks = clients.select("client", "requests", level).groupBy(network.alias("network"), "numbers")
    networks = networks.agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"))
    # At most 1 + 256 + 65,536 networks contain others.
    outer = networks.where("numbers < 3").select(F.col("network").alias("outer"), F.col("requests").alias("all"))
    found = networks.where("numbers > 0").withColumn("outer", first("network", F.col("numbers") - 1)).join(F.broadcast(outer), "outer")
    return found.select(
        "network",
        (F.col("numbers") * 8).cast("int").alias("bits"),
        "requests",
        "clients",
        (F.col("requests") / F.col("all")).alias("share"),
        on_blocklist(F.substring_index("network", ".", 1)).alias("blocked"),
    )


def page_traffic(access_log: DataFrame, share: int = 95) -> DataFrame:
    """Requests, clients, errors and response sizes per page and day of an access-log table.

    Returns (day, page, requests, clients, errors, total_bytes, p95_bytes). A request counts if
    it has three parts; its page is the second one up to the first ``?``. ``p95_bytes`` is
    the smallest size that ``share`` percent of the responses don't exceed. Rows are added
    up per client and per size first, so a busy page is spread over tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("time") / MICROS_PER_DAY).cast("int")).alias("day")
    page = F.substring_index(F.get(F.split("request", " "), F.lit(1)), "?", 1).alias("page")
    used = access_log.where(F.regexp_like("request", F.lit(r"\A[^ ]+ [^ ]+ [^ ]+\z")))
    used = used.select(day, page, "client", "bytes", F.col("status").between(400, 599).cast("long").alias("error"))
    parts = used.groupBy("day", "page", "client").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("error").alias("errors"), F.sum(F.col("bytes").cast("decimal(20,0)")).alias("size")
    )
    pages = parts.groupBy("day", "page").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.sum("errors").alias("errors"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("decimal(38,0)").alias("total_bytes"),
    )
    sizes = used.where("bytes is not null").groupBy("day", "page", "bytes").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("day", "page")
    reached = F.sum("n").over(whole.orderBy("bytes")) * 100 >= F.sum("n").over(whole) * share
    sizes = sizes.select("day", "page", F.when(reached, F.col("bytes")).alias("bytes"))
    return pages.join(sizes.groupBy("day", "page").agg(F.min("bytes").alias("p95_bytes")), ["day", "page"], "left")


def request_bursts(records: DataFrame, seconds: int = 60, block: int = BURST_BLOCK) -> DataFrame:
    """The busiest ``seconds`` of each client: (client, requests, peak, peak_start, blocked).

    ``records`` has ``client`` and ``timestamp``, one row per request; those without a time
    are left out. A burst starts at a request and ends before the same moment ``seconds``
    later; of equal bursts the earliest counts. ``block`` is at least ``seconds``.

    The requests in a burst are those before its end less those before its start, so one
    ordered pass counts all of them. A client's time is cut into blocks, which different tasks
    take; the first requests of a block also go to the one before, where bursts reach over.
    """
    span, length = seconds * 1_000_000, block * 1_000_000
    at = F.unix_micros("timestamp").alias("at")
    times = records.where("timestamp is not null").groupBy("client", at).agg(F.count(F.lit(1)).alias("n"))

    def mark(block_no, moment, n, start):
        return F.struct(block_no.alias("block"), moment.alias("moment"), n.alias("n"), start.alias("start"))

    own, time, none = F.floor(F.col("at") / length), F.col("at"), F.lit(0).cast("long")
    marks = F.array(mark(own, time, F.col("n"), time), mark(own, time + span, none, time))
    earlier = F.array(mark(own - 1, time, F.col("n"), F.lit(None).cast("long")))
    marks = F.when(time - own * length < span, F.concat(marks, earlier)).otherwise(marks)
    marks = times.select("client", F.inline(marks))
    # Counts what lies before a moment, without the moment itself.
    before = Window.partitionBy("client", "block").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("start is not null")
    load = (F.max("before") - F.min("before")).alias("load")
    bursts = marks.groupBy("client", "block", "start").agg(F.sum("n").alias("n"), load)
    found = bursts.groupBy("client").agg(F.sum("n").alias("requests"), F.max(F.struct("load", (-F.col("start")).alias("minus_start"))).alias("top"))
    return found.select(
        "client",
        "requests",
        F.col("top.load").alias("peak"),
        F.timestamp_micros(-F.col("top.minus_start")).alias("peak_start"),
        on_blocklist(F.substring_index("client", ".", 1)).alias("blocked"),
    )
