"""Where cars are fast, and how laps went, from decoded telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.telemetry import finite
from riverbed.session import ensure_checkpoint_dir

CELL_METRES = 50
GROUND_LIMIT = 1_000_000
HEATMAP_FIELDS = ("gameOn", "posX", "posZ", "speed", "brake")

LAP_FIELDS = ("gameOn", "speed", "lastLap", "currentRaceTime", "lapNumber")
COMPARED_FIELDS = (*LAP_FIELDS, "travel", "currentLap")
MARK_METRES = 100
RESTART_SECONDS = 5
BLOCK_OFFSETS = 1_000_000


def track_heatmap(decoded: DataFrame, cell_metres: int = CELL_METRES) -> DataFrame:
    """(cell_x, cell_z, packets, mean_speed, top_speed, braking_share) per square of ground.

    Only race-on packets with a finite speed and a position on the ground count.
    """
    on_ground = lambda c: (F.col(c) > -GROUND_LIMIT) & (F.col(c) < GROUND_LIMIT)
    used = decoded.where((F.col("gameOn") == 1) & finite("speed") & on_ground("posX") & on_ground("posZ"))
    cell = lambda c: F.floor(F.col(c) / cell_metres)
    return used.groupBy(cell("posX").alias("cell_x"), cell("posZ").alias("cell_z")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("top_speed"),
        (F.count_if(F.col("brake") > 0) / F.count(F.lit(1))).alias("braking_share"),
    )


def _last(value: Column | str, over) -> Column:
    return F.last(value, ignorenulls=True).over(over)


def _placed(packets: DataFrame, block: int) -> DataFrame:
    """Give each packet its ``place``, race and lap, and drop those between laps.

    Packets are ordered within blocks of offsets, so a rig that sends most packets is
    spread over many tasks. A summary with one row per rig and block carries over what
    a block must know of its neighbours: the last race time, the number of races so
    far, and the nearest laps on either side.
    """
    keys = ["partition", "rig", "block"]
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    forward, backward = group.orderBy("offset"), group.orderBy(F.desc("offset"))
    restart = F.col("time") < _last("time", forward.rowsBetween(*before)) - RESTART_SECONDS
    rows = packets.withColumn("block", F.floor(F.col("offset") / block)).withColumn("restart", F.when(restart, 1).otherwise(0))
    rows = rows.withColumn("restarts", F.sum("restart").over(forward.rowsBetween(*so_far)))
    # Whether the block has given a race time yet: only from there on can it tell a new race from the last block's.
    rows = rows.withColumn("timed", F.least(F.count("time").over(forward.rowsBetween(*so_far)), F.lit(1)))
    rows = rows.withColumn("at", F.when(F.col("on"), F.struct("restarts", "timed", "lap")))
    rows = rows.withColumn("behind", _last("at", forward.rowsBetween(*so_far))).withColumn("ahead", _last("at", backward.rowsBetween(*so_far)))
    ensure_checkpoint_dir(packets.sparkSession)
    rows = rows.drop("restart").checkpoint()

    has_time, is_on = F.when(F.col("time").isNotNull(), F.col("offset")), F.when(F.col("on"), F.col("offset"))
    blocks = rows.groupBy(*keys).agg(
        F.min_by("time", has_time).alias("first_time"),
        F.max_by("time", has_time).alias("last_time"),
        F.max("restarts").alias("block_restarts"),
        F.min_by("at", is_on).alias("first_at"),
        F.max_by("at", is_on).alias("last_at"),
    )
    rig = Window.partitionBy("partition", "rig")
    earlier, later = rig.orderBy("block").rowsBetween(*before), rig.orderBy(F.desc("block")).rowsBetween(*before)
    crossing = F.when(F.col("first_time") < _last("last_time", earlier) - RESTART_SECONDS, 1).otherwise(0)
    blocks = blocks.withColumn("crossing", crossing)
    blocks = blocks.withColumn("races", F.coalesce(F.sum(F.col("block_restarts") + F.col("crossing")).over(earlier), F.lit(0)))

    def place(at: str) -> Column:
        race = F.col("races") + F.col(at)["restarts"] + F.col(at)["timed"] * F.col("crossing") + 1
        return F.when(F.col(at).isNotNull(), F.struct(race.cast("int").alias("race"), F.col(at)["lap"].alias("lap")))

    blocks = blocks.withColumn("first_at", place("first_at")).withColumn("last_at", place("last_at"))
    blocks = blocks.select(*keys, "crossing", "races", _last("last_at", earlier).alias("came"), _last("first_at", later).alias("comes"))
    joined = rows.join(blocks, keys)
    joined = joined.withColumn("place", F.coalesce(place("behind"), "came"))
    return joined.where(F.col("place") == F.coalesce(place("ahead"), "comes"))


def lap_summary(decoded: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per partition, rig, race and lap: packets, race_on_share, top_speed and lap_time.

    ``decoded`` has ``partition``, ``offset``, ``rig`` and ``LAP_FIELDS``; packets
    without a rig are left out. A race starts anew when the race clock falls by more
    than five seconds. A race-off packet counts for a lap only if the race-on packets
    around it share that lap. The lap time is what the next lap first reports as the last.
    """
    return _summary(_placed(_readings(decoded), block))


def _readings(decoded: DataFrame, *more: Column) -> DataFrame:
    """What laps are told apart and summed up by, for each packet with a rig."""
    on = F.col("gameOn") == 1
    return decoded.where("rig is not null").select(
        "partition",
        "rig",
        "offset",
        on.alias("on"),
        F.col("lapNumber").alias("lap"),
        F.when(on & finite("currentRaceTime"), F.col("currentRaceTime")).alias("time"),
        F.when(on & finite("speed"), F.col("speed")).alias("speed"),
        F.when(on & finite("lastLap"), F.col("lastLap")).alias("last_lap"),
        *more,
    )


def _summary(placed: DataFrame) -> DataFrame:
    race = ["partition", "rig", F.col("place.race").alias("race")]
    laps = placed.groupBy(*race, F.col("place.lap").alias("lap")).agg(
        F.count(F.lit(1)).alias("packets"),
        (F.count_if("on") / F.count(F.lit(1))).alias("race_on_share"),
        F.max("speed").alias("top_speed"),
        F.min_by("last_lap", F.when(F.col("last_lap").isNotNull(), F.col("offset"))).alias("reported"),
    )
    order = Window.partitionBy("partition", "rig", "race").orderBy("lap")
    lap_time = F.when(F.lead("lap").over(order) == F.col("lap") + 1, F.lead("reported").over(order))
    return laps.withColumn("lap_time", lap_time).drop("reported")


def compare_laps(decoded: DataFrame, metres: int = MARK_METRES, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Each lap beside the best lap of its race, at marks every ``metres`` along the track.

    ``decoded`` is as for :func:`lap_summary`, with ``COMPARED_FIELDS``. Returns (partition, rig, race,
    lap, mark, seconds, speed, best_seconds, best_speed) for the marks that both laps reach. The best
    lap has the smallest lap time above zero; a race without one gives no rows. Distance and
    seconds start at the lap's first used position, and values at a mark lie on the line
    between the packets around it. Race-off packets, readings that aren't finite and
    positions off the ground aren't used; of packets at one position the earliest in the lap counts.
    """
    usable = (F.col("gameOn") == 1) & finite("currentLap") & finite("speed")
    usable &= (F.col("travel") > -GROUND_LIMIT) & (F.col("travel") < GROUND_LIMIT)
    point = F.when(usable, F.struct("travel", F.col("currentLap").alias("clock"), "speed")).alias("point")
    placed = _placed(_readings(decoded, point), block)
    race = ["partition", "rig", "race"]
    laps = _summary(placed).where("lap_time > 0")
    best = laps.groupBy(*race).agg(F.min(F.struct("lap_time", "lap"))["lap"].alias("best"))

    points = placed.where("point is not null").groupBy("partition", "rig", "place", "point.travel")
    points = points.agg(F.min(F.struct("point.clock", "point.speed")).alias("at"))
    order = Window.partitionBy("partition", "rig", "place").orderBy("travel")
    first = lambda value: F.first(value).over(order)
    points = points.select(
        *race[:2],
        "place.race",
        "place.lap",
        (F.col("travel") - first("travel")).alias("from"),
        (F.lead("travel").over(order) - first("travel")).alias("to"),
        (F.col("at.clock") - first("at.clock")).alias("seconds"),
        (F.lead("at.clock").over(order) - first("at.clock")).alias("next_seconds"),
        F.col("at.speed").alias("speed"),
        F.lead("at.speed").over(order).alias("next_speed"),
    )
    # Each packet answers for the marks from its own place up to the next packet; the last one for its place only.
    low = F.greatest(F.ceil(F.col("from") / metres), F.lit(1))
    high = F.coalesce(F.ceil(F.col("to") / metres) - 1, F.floor(F.col("from") / metres))
    spans = points.withColumns({"low": low, "high": high}).where("low <= high")
    marks = spans.withColumn("mark", F.explode(F.sequence(F.col("low") * metres, F.col("high") * metres, F.lit(metres).cast("long"))))
    share = F.coalesce((F.col("mark") - F.col("from")) / (F.col("to") - F.col("from")), F.lit(0.0))
    between = lambda name: (F.col(name) + F.coalesce((F.col(f"next_{name}") - F.col(name)) * share, F.lit(0.0))).alias(name)
    marks = marks.select(*race, "lap", F.col("mark").cast("int").alias("mark"), between("seconds"), between("speed"))
    marks = marks.join(best, race)
    ensure_checkpoint_dir(decoded.sparkSession)
    marks = marks.checkpoint()
    fastest = marks.where("lap = best").select(*race, "mark", F.col("seconds").alias("best_seconds"), F.col("speed").alias("best_speed"))
    return marks.drop("best").join(fastest, [*race, "mark"]).select(*race, "lap", "mark", "seconds", "speed", "best_seconds", "best_speed")
