"""Deterministic assignment of customers to parts by a salted key hash.

``u`` is the unsigned integer of the first 8 hex digits of the MD5 digest of a
salt followed by the key. It depends on nothing but the key and the salt, so
row order, partitioning and reruns never move a customer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column, salt: str) -> Column:
    """Unsigned 32-bit hash of ``salt || key`` as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), key)), 1, 8), 16, 10).cast("bigint")


def split_label(key: Column, salt: str, validation_ratio: float) -> Column:
    """'validation' when ``u < validation_ratio * 2^32`` (about that share of keys), else 'train'.

    The threshold is compared as a fraction, so no key is moved by rounding it.
    """
    threshold = float(validation_ratio) * 2**32
    return F.when(key_hash(key, salt).cast("double") < F.lit(threshold), "validation").otherwise("train")


def fold_number(key: Column, salt: str, n_folds: int) -> Column:
    """Fold 0 to ``n_folds - 1`` of a key."""
    return F.pmod(key_hash(key, salt), F.lit(n_folds)).cast("int")
