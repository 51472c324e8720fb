"""Salted hashing of ids for group assignment and deterministic pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_WORD_DIGITS = 8
_DIGEST_DIGITS = 32


def hash_group(
    id_column: str | Column, salt: str | Column, n_groups: int | Column
) -> Column:
    """Assign a group by taking the MD5 digest of ``<id>-<salt>``, as a 128-bit integer, modulo ``n_groups``.

    Spark has no 128-bit integer type, so the remainder is computed 32 bits at a time.
    """
    if isinstance(n_groups, int) and not 0 < n_groups < 2**31:
        raise ValueError(f"n_groups must be a positive 32-bit integer, got {n_groups}")
    ids = col(id_column) if isinstance(id_column, str) else id_column
    digest = md5(concat(ids.cast("string"), lit("-"), lit(salt)))
    remainder = lit(0).cast("long")
    for position in range(1, _DIGEST_DIGITS, _WORD_DIGITS):
        word = conv(substring(digest, position, _WORD_DIGITS), 16, 10).cast("long")
        remainder = (remainder * 16**_WORD_DIGITS + word) % n_groups
    return remainder.cast("int")


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
