"""A portable, partitioning-independent hash for generated data.

Generated values must not depend on the cluster, partition count or session,
so ``rand()`` is never used. ``unit_hash`` takes the first eight hex digits of
the MD5 of a string and keeps 31 bits; DuckDB computes the same value as
``('0x' || substr(md5(s), 1, 8))::bigint & 2147483647``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(*parts: Column | str) -> Column:
    """Non-negative 31-bit hash of the parts joined by ':' (strings or columns)."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    text = F.concat_ws(":", *cols)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(2147483647))


def bucket(k: int, *parts: Column | str) -> Column:
    """Hash of the parts reduced to ``0 .. k-1``."""
    return F.pmod(unit_hash(*parts), F.lit(k))
