"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed mixed into every reproducible hash draw.
SEED = 42


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(c: str | Column) -> Column:
    """1 when the flag is exactly 'D' (yes), else 0; null, case and padding give 0."""
    return F.when(col_(c) == F.lit("D"), 1).otherwise(0).cast("int")


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def has_text(c: str | Column) -> Column:
    """True when the string has at least one non-space character."""
    return F.coalesce(F.length(F.trim(col_(c))) > 0, F.lit(False))


def md5_key(*parts: str | Column, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>|part1|part2...'``.

    Used to draw reproducible samples without depending on row order.
    """
    cols = [F.lit(str(seed))] + [col_(p).cast("string") for p in parts]
    return F.md5(F.concat_ws("|", *cols))


def md5_bucket(*parts: str | Column, seed: int = SEED) -> Column:
    """First 8 hex digits of :func:`md5_key` read as an unsigned integer."""
    return F.conv(F.substring(md5_key(*parts, seed=seed), 1, 8), 16, 10).cast("long")


def band(c: str | Column, edges: list[float], closed: str = "right") -> Column:
    """Index of the band holding the value, or null outside all bands.

    ``closed='right'`` gives bands (e0, e1], (e1, e2], ...; ``'left'`` gives
    [e0, e1), [e1, e2), ...
    """
    x = col_(c)
    expr = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        inside = (x > lo) & (x <= hi) if closed == "right" else (x >= lo) & (x < hi)
        expr = F.when(inside, F.lit(i)).otherwise(expr)
    return expr


# Age bands (0,25], (25,35], (35,50], (50,65], (65,100].
AGE_BAND_EDGES = [0, 25, 35, 50, 65, 100]


def age_band(c: str | Column) -> Column:
    return band(c, AGE_BAND_EDGES, closed="right")


def pseudo_key(c: str | Column) -> Column:
    """First 12 hex digits of the SHA-256 digest of the UTF-8 text."""
    return F.substring(F.sha2(col_(c), 256), 1, 12)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col_(later), col_(earlier))
