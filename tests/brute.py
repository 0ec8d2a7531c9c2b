"""Plain-Python versions of the jobs, row by row, to check the Spark plans against.

They read the same Parquet tables with PyArrow and apply each rule directly,
so they are slow but easy to audit. Used on small tables only.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

BLOCKLIST = {"10", "11", "12", "13", "14", "15", "16", "91", "92", "112", "126", "163", "194", "198", "212", "224"}

# Word characters: Alphabetic, marks, decimal digits, connector punctuation, join controls.
WORD = regex.compile(r"[\p{Alphabetic}\p{M}\p{Nd}\p{Pc}‌‍]+")
STARTS_WORD = regex.compile(r"[\p{Alphabetic}\p{M}\p{Nd}\p{Pc}‌‍]")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def unique_records(tables_dir: str, name: str) -> list[dict]:
    seen = {}
    for r in rows(tables_dir, name):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    low = text.lower()
    words = WORD.findall(low)
    if low == "" or (words and not STARTS_WORD.match(low)):
        return [""] + words
    return words


def word_counts(texts) -> Counter:
    c = Counter()
    for t in texts:
        c.update(tokens(t))
    return c


def prefix(line: str | None) -> str | None:
    if line is None:
        return None
    if line and set(line) == {" "}:
        return None
    token = line.split(" ", 1)[0]
    if token and set(token) == {"."}:
        return None
    return token.split(".", 1)[0]


def log_lines(content: bytes | None) -> list[str]:
    if content is None:
        return []
    text = decode(content)
    pieces = re.split(r"\r\n|\r|\n", text)
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return pieces


# Telemetry layout written out as struct codes at literal offsets.
PACKET = [
    ("gameOn", 0, "<i"), ("timestamp", 4, "<I"),
    *[(n, 8 + 4 * i, "<f") for i, n in enumerate(
        ["maxRPM", "idleRPM", "currentRPM", "accelX", "accelY", "accelZ", "velX", "velY", "velZ",
         "angX", "angY", "angZ", "yaw", "pitch", "roll"])],
    *[(n, 212 + 4 * i, "<i") for i, n in enumerate(["carID", "carClass", "carPreform", "drivetrainType", "numCyl"])],
    *[(n, 244 + 4 * i, "<f") for i, n in enumerate(
        ["posX", "posY", "posZ", "speed", "power", "torque", "flTemp", "frTemp", "blTemp", "brTemp",
         "boost", "fuel", "travel", "bestLap", "lastLap", "currentLap", "currentRaceTime"])],
    ("lapNumber", 312, "<h"),
    *[(n, 314 + i, "<B") for i, n in enumerate(["racePos", "accel", "brake", "clutch", "handBrake", "gear"])],
    *[(n, 320 + i, "<b") for i, n in enumerate(["steer", "drivingLine", "brakeDifference"])],
]


def decode_packet(b: bytes) -> dict:
    return {name: struct.unpack_from(code, b, off)[0] for name, off, code in PACKET}


def same_float(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def json_equal(text: str, decoded: dict) -> bool:
    obj = json.loads(text)
    if list(obj) != [n for n, _o, _c in PACKET]:
        return False
    for name, _o, _c in PACKET:
        want = decoded[name]
        if isinstance(want, float) and (math.isnan(want) or math.isinf(want)):
            want = None
        if obj[name] != want:
            return False
    return True


def hour_counts(records) -> dict:
    out = defaultdict(Counter)
    for r in records:
        ts = r["timestamp"]
        start = ts.replace(minute=0, second=0, microsecond=0)
        out[start].update(tokens(decode(r["value"])))
    return out
