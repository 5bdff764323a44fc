"""Portable pseudo-random numbers keyed by row content.

``unit_hash(seed, *keys)`` is the first 32 bits of md5("<seed>:<k1>:<k2>...")
divided by 2^32: a number in [0, 1) that depends only on the key and seed,
never on partitioning or on the order tasks run. The same value can be
computed in any SQL engine that has md5, so samples and splits are
reproducible outside Spark as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed, *keys) -> Column:
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def unit_hash_sql(seed, *keys: str) -> str:
    """The same number as a DuckDB SQL expression, for result checks."""
    inner = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({inner}), 1, 8)) AS UBIGINT) / 4294967296.0)"
