"""Reproducible randomness keyed by values, not by partition layout.

Spark's ``rand``/``randn`` and ``randomSplit`` depend on how rows fall into
partitions. Every draw here is a pure function of its key parts instead: the parts
(integers or strings) are joined with ':', hashed with MD5, and the first 13 hex
digits (52 bits) give an integer h; the uniform is (h + 0.5) / 2^52, strictly inside
(0, 1). The same recipe is easy to state in SQL engines, which makes the draws
checkable. Normals use the Box-Muller transform on two keyed uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    return F.lit(str(p))


def keyed_digest(*parts) -> Column:
    """The hash behind a keyed draw, as text. Digests sort as the draws do."""
    return F.md5(F.concat_ws(":", *[_part(p) for p in parts]))


def digest_bound(share: Column) -> Column:
    """A text that ``share`` of all digests are below. Comparing it with a digest is faster than computing the draw."""
    digits = F.lpad(F.lower(F.hex((F.least(share, F.lit(0.5)) * _SCALE).cast("bigint"))), 13, "0")
    return F.when(share <= 0.5, digits).otherwise("g")  # after all digits: for a larger share, all digests are below


def keyed_uniform(*parts) -> Column:
    """Uniform double in (0, 1) determined by the key parts."""
    h = F.conv(F.substring(keyed_digest(*parts), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + 0.5) / F.lit(_SCALE)


def keyed_normal(*parts) -> Column:
    """Standard normal draw determined by the key parts (Box-Muller)."""
    u1 = keyed_uniform(*parts, "n1")
    u2 = keyed_uniform(*parts, "n2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_uniform_sql(*parts: str) -> str:
    """The same uniform written as DuckDB SQL over column expressions or quoted literals."""
    joined = " || ':' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"((CAST(('0x' || SUBSTR(MD5({joined}), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)"
