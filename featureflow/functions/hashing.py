"""MD5-based expressions: key-based splits and feature hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "validation", "test")


def _hex_chunk(hex_digest: Column, start: int) -> Column:
    """Eight hex digits starting at 1-based ``start`` as an unsigned 32-bit value in a long."""
    return F.conv(F.substring(hex_digest, start, 8), 16, 10).cast("bigint")


def split_unit(key: Column, seed: str = "42") -> Column:
    """u in [0, 1): the first 32 bits of md5('<seed>:<key>') divided by 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return _hex_chunk(digest, 1) / F.lit(4294967296.0)


def falls_under(key: Column, share: float, seed: str = "42") -> Column:
    """Whether ``split_unit(key)`` is less than ``share``.

    Digits are compared as text, which orders them like the numbers and saves converting each of many draws.
    """
    limit = math.ceil(share * 2**32)
    if limit >= 2**32:
        return key.isNotNull()
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))) < F.lit(f"{max(limit, 0):08x}")


def split_of(key: Column, weights=(0.8, 0.1, 0.1), seed: str = "42",
             names=SPLIT_NAMES) -> Column:
    """Seeded key-based split: name i when u falls under the i-th cumulative weight.

    The assignment depends only on the key, so it does not change with row order,
    partitioning or repeated rows.
    """
    total = float(sum(weights))
    u = split_unit(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def md5_bucket(token: Column, num_buckets: int) -> Column:
    """md5(token) read as a 128-bit unsigned integer, modulo ``num_buckets``.

    The 128-bit value does not fit a long, so the four 32-bit chunks are folded from the left
    with r <- (r * 2^32 + chunk) mod B, which stays within a long for B < 2^31. When B divides
    2^32 only the last chunk matters.
    """
    if num_buckets < 1 or num_buckets >= 2**31:
        raise ValueError("num_buckets must lie in [1, 2^31)")
    digest = F.md5(token)
    b = F.lit(num_buckets).cast("bigint")
    if (2**32) % num_buckets == 0:
        return F.pmod(_hex_chunk(digest, 25), b).cast("int")
    r = F.lit(0).cast("bigint")
    for start in (1, 9, 17, 25):
        r = F.pmod(r * F.lit(4294967296).cast("bigint") + _hex_chunk(digest, start), b)
    return r.cast("int")
