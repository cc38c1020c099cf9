"""IPv4 address helpers as native Column expressions.

An address is valid when its text, with surrounding spaces trimmed, is four
decimal octets of 0-255 joined by dots.  Its integer form is a*2^24 + b*2^16 +
c*2^8 + d, and the coarse join key used by bucketed range lookups is that integer
divided by 65536 (its first two octets).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ip_to_int(text: Column) -> Column:
    """Integer value of a dotted IPv4 text, or NULL when it is not a valid address.

    One regular-expression test guards the shape; the octets come from a plain
    split, which keeps the expression cheap and inside generated code.
    """
    t = F.trim(text)
    octets = [F.get(F.split(t, r"\.", -1), i).cast("bigint") for i in range(4)]
    valid = t.rlike(IPV4_PATTERN)
    for o in octets:
        valid = valid & (o <= 255)
    return F.when(valid, octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])


def ip_join_key(ip_int: Column, bits: int = 16) -> Column:
    """Coarse bucket of an integer address: the address shifted right by ``bits``."""
    return F.shiftright(ip_int, bits)


def int_to_ip(ip_int: Column) -> Column:
    """Dotted text of an integer address."""
    return F.concat_ws(".", *[F.shiftright(ip_int, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)])
