"""Column expressions shared by the operators; all are Spark built-ins, no UDFs."""

from reelkit.functions.hashing import hash_bucket, hash_sign, md5_prefix, split_digest
from reelkit.functions.text import (
    NULL_LIKE,
    TOKEN_PATTERN,
    is_null_like,
    normalize_category,
    normalize_tag,
    null_if_like,
    tokens,
)
from reelkit.functions.time import day_label, epoch_day

__all__ = [
    "NULL_LIKE",
    "TOKEN_PATTERN",
    "day_label",
    "epoch_day",
    "hash_bucket",
    "hash_sign",
    "is_null_like",
    "md5_prefix",
    "normalize_category",
    "normalize_tag",
    "null_if_like",
    "split_digest",
    "tokens",
]
