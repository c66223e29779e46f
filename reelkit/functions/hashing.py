"""Deterministic hashing from MD5 digests, identical in any engine with ``md5``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token's hash sign is negative when the 32-bit prefix has its top bit set.
SIGN_BIT = 2**31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_prefix(c: Column | str) -> Column:
    """Unsigned value of the first 8 hex digits of the MD5 of the text's UTF-8 bytes."""
    return F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")


def hash_bucket(h: Column | str, buckets: int) -> Column:
    """Bucket of a hash prefix: ``h mod buckets``."""
    return (_col(h) % F.lit(buckets)).cast("int")


def hash_sign(h: Column | str) -> Column:
    """``-1`` when the hash prefix is at least 2^31, else ``+1``."""
    return F.when(_col(h) >= F.lit(SIGN_BIT), F.lit(-1)).otherwise(F.lit(1))


def split_digest(seed: int | Column, run: int | Column, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<run>:<key>'``; orders rows for repeatable splits."""
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    run_c = run if isinstance(run, Column) else F.lit(str(run))
    return F.md5(F.concat_ws(":", seed_c.cast("string"), run_c.cast("string"), _col(key).cast("string")))
