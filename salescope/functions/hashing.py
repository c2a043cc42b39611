"""Repeatable hash draws for splits, folds and samples.

A row's draw ``h`` is the first 8 hex digits of the lower-case MD5 of the text
``seed|part1|part2...`` (decimal integers, no padding) read as an unsigned 32-bit integer.
It depends only on the key, never on partitioning or row order, and any SQL engine with
``md5`` can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def hash_draw(seed: int, *parts: Column | str) -> Column:
    """Unsigned 32-bit draw from the MD5 of ``seed|part...`` (a bigint column)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def below_fraction(draw: Column, fraction: float) -> Column:
    """True when the draw falls below ``fraction`` of the 32-bit range."""
    return draw.cast("double") < F.lit(float(fraction) * TWO_POW_32)
