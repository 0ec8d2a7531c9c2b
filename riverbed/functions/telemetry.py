"""The racing telemetry packet layout and a vectorized Arrow decoder.

A packet is a little-endian datagram. The 49 fields below are the ones this
package reads; bytes 68-211 (per-wheel data) and 232-243 (undocumented) are
skipped and never affect a decoded row. A packet needs at least 323 bytes;
anything past byte 322 is ignored.

The decoder runs inside ``mapInArrow``: each Arrow batch of fixed-size packets
is viewed as a NumPy structured array without copying, so decoding costs a
few vector operations per batch instead of 49 scalar reads per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

PACKET_MIN_BYTES = 323

# Field name, byte offset and wire type of every decoded field, in output order.
# Wire types: s32/u32 = 4-byte signed/unsigned int, f32 = 4-byte float,
# s16 = 2-byte signed int, u8/s8 = 1-byte unsigned/signed int.
PACKET_FIELDS = (
    ("gameOn", 0, "s32"),
    ("timestamp", 4, "u32"),
    ("maxRPM", 8, "f32"),
    ("idleRPM", 12, "f32"),
    ("currentRPM", 16, "f32"),
    ("accelX", 20, "f32"),
    ("accelY", 24, "f32"),
    ("accelZ", 28, "f32"),
    ("velX", 32, "f32"),
    ("velY", 36, "f32"),
    ("velZ", 40, "f32"),
    ("angX", 44, "f32"),
    ("angY", 48, "f32"),
    ("angZ", 52, "f32"),
    ("yaw", 56, "f32"),
    ("pitch", 60, "f32"),
    ("roll", 64, "f32"),
    ("carID", 212, "s32"),
    ("carClass", 216, "s32"),
    ("carPreform", 220, "s32"),
    ("drivetrainType", 224, "s32"),
    ("numCyl", 228, "s32"),
    ("posX", 244, "f32"),
    ("posY", 248, "f32"),
    ("posZ", 252, "f32"),
    ("speed", 256, "f32"),
    ("power", 260, "f32"),
    ("torque", 264, "f32"),
    ("flTemp", 268, "f32"),
    ("frTemp", 272, "f32"),
    ("blTemp", 276, "f32"),
    ("brTemp", 280, "f32"),
    ("boost", 284, "f32"),
    ("fuel", 288, "f32"),
    ("travel", 292, "f32"),
    ("bestLap", 296, "f32"),
    ("lastLap", 300, "f32"),
    ("currentLap", 304, "f32"),
    ("currentRaceTime", 308, "f32"),
    ("lapNumber", 312, "s16"),
    ("racePos", 314, "u8"),
    ("accel", 315, "u8"),
    ("brake", 316, "u8"),
    ("clutch", 317, "u8"),
    ("handBrake", 318, "u8"),
    ("gear", 319, "u8"),
    ("steer", 320, "s8"),
    ("drivingLine", 321, "s8"),
    ("brakeDifference", 322, "s8"),
)

# Wire type -> (NumPy little-endian dtype, widened NumPy dtype, Spark type).
# f32 widens exactly to double; u32 needs 64 bits; small ints widen to int.
WIRE_TYPES = {
    "s32": ("<i4", np.int32, T.IntegerType()),
    "u32": ("<u4", np.int64, T.LongType()),
    "f32": ("<f4", np.float64, T.DoubleType()),
    "s16": ("<i2", np.int32, T.IntegerType()),
    "u8": ("u1", np.int32, T.IntegerType()),
    "s8": ("i1", np.int32, T.IntegerType()),
}

FIELD_NAMES = tuple(name for name, _offset, _wire in PACKET_FIELDS)
FLOAT_FIELDS = tuple(name for name, _offset, wire in PACKET_FIELDS if wire == "f32")

PACKET_DTYPE = np.dtype(
    {
        "names": list(FIELD_NAMES),
        "formats": [WIRE_TYPES[wire][0] for _n, _o, wire in PACKET_FIELDS],
        "offsets": [offset for _n, offset, _w in PACKET_FIELDS],
        "itemsize": PACKET_MIN_BYTES,
    }
)


def telemetry_schema(fields: Sequence[str] = FIELD_NAMES) -> T.StructType:
    """Spark schema of the decoded fields, in the order asked for."""
    wires = {name: wire for name, _o, wire in PACKET_FIELDS}
    return T.StructType([T.StructField(name, WIRE_TYPES[wires[name]][2], True) for name in fields])


def _fixed_width_bytes(packets: pa.Array) -> np.ndarray:
    """The bytes of an Arrow binary array whose values are all PACKET_MIN_BYTES long."""
    n = len(packets)
    width = PACKET_MIN_BYTES
    if n == 0:
        return np.empty(0, dtype=np.uint8)
    if pa.types.is_large_binary(packets.type):
        off_type, off_size = np.int64, 8
    else:
        off_type, off_size = np.int32, 4
    _validity, off_buf, data_buf = packets.buffers()[:3]
    offsets = np.frombuffer(off_buf, dtype=off_type, count=n + 1, offset=packets.offset * off_size)
    data = np.frombuffer(data_buf, dtype=np.uint8)
    start, end = int(offsets[0]), int(offsets[-1])
    if end - start == n * width and np.all(np.diff(offsets) == width):
        return data[start:end]
    raise ValueError(f"packets must be cut to {width} bytes before decoding")


def decode_packet_batch(packets: pa.Array, fields: Sequence[str] = FIELD_NAMES) -> list[pa.Array]:
    """Decode ``fields`` of an Arrow array of 323-byte packets, one Arrow array each."""
    raw = _fixed_width_bytes(packets)
    records = np.frombuffer(np.ascontiguousarray(raw), dtype=PACKET_DTYPE)
    wires = {name: wire for name, _offset, wire in PACKET_FIELDS}
    return [pa.array(records[name].astype(WIRE_TYPES[wires[name]][1])) for name in fields]
