"""Small helpers for frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused(name: str, *frames: DataFrame) -> str:
    """`name`, with underscores added until no frame has a column of that name in any letter case."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def bit_filter(slots: DataFrame, bits: int = 24) -> bytes:
    """A bit for each number below 2^bits, set for those in the only column of `slots`: 2 MB for 24 bits, for any number of rows."""
    slot = F.col(slots.columns[0]).cast("long")
    rows = (
        slots.groupBy(F.shiftright(slot, 15).alias("block"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits")).collect()
    )
    out = bytearray((1 << bits) // 8)
    for row in rows:
        out[row.block * 4096 : row.block * 4096 + 4096] = row.bits
    return bytes(out)
