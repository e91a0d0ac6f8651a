"""Activity bitmasks held in a bigint, one bit per day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_BITS = 32


def day_bit(as_of: Column, day: Column) -> Column:
    """Bit of ``day`` in a mask ending on ``as_of``: the as-of day is bit 31."""
    return shift_left(F.lit(1).cast("bigint"), F.lit(MASK_BITS - 1) - F.datediff(as_of, day))


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a per-row shift (the Python wrapper only takes a constant)."""
    return F.call_function("shiftleft", value, bits.cast("int"))


def bits_string(mask: Column) -> Column:
    """The low 32 bits as a string of '0'/'1', highest bit first."""
    low = mask.bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint"))
    return F.lpad(F.bin(low), MASK_BITS, "0")


def set_bits(mask: Column) -> Column:
    return F.bit_count(mask).cast("int")


def bit_is_set(mask: Column, position: Column) -> Column:
    return F.call_function("shiftright", mask, position.cast("int")).bitwiseAND(F.lit(1).cast("bigint")) == 1
