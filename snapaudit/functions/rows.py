"""Row serialisation and hashing.

``concat_ws`` and ``xxhash64`` skip nulls, so rows such as (null, 'a') and
('a', null) collide. The canonical text below length-prefixes every value
and writes null as ``-``, which keeps null, blank and any delimiter in the
data distinct, so equal text means equal rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_row(columns: Iterable[str]) -> Column:
    """Text of a row over ``columns`` taken in code-point order of their names.

    Each non-null value ``v`` becomes ``<number of characters of v>:v``;
    null becomes ``-``. Values are used exactly as stored.
    """
    parts = [
        F.coalesce(F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
        for c in sorted(columns)
    ]
    return F.concat(*parts)


def row_hash(text: Column) -> Column:
    """60-bit content hash: the first 15 hex digits of SHA-256 of ``text``."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def row_digest(columns: Iterable[str]) -> Column:
    """128 bits that stand for a row's content where only equality matters; null and blank are told apart."""
    columns = list(columns)
    # The hash passes over nulls, so which values are null is hashed as well.
    content = [*columns, *[F.col(c).isNull() for c in columns]]
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))


def hash_sum(hash_col: Column) -> Column:
    """Exact, order-free sum of row hashes; 64-bit sums would overflow."""
    return F.sum(hash_col.cast("decimal(38,0)")).cast("decimal(38,0)")
