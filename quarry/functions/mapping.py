"""Lookups, label snapping and binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(col: Column | str, mapping: Mapping, strict: bool = False) -> Column:
    """Look ``col`` up in a constant mapping; unmapped values give NULL, or fail the job if ``strict``."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, c)
    if not strict:
        return found
    return F.when(c.isNull() | found.isNotNull(), found).otherwise(
        F.raise_error(F.concat(F.lit("unmapped value: "), c.cast("string")))
    )


def route(col: Column | str, routes: Sequence[str], default: int = 0) -> Column:
    """Bucket number of a category: its index in ``routes``, or ``default`` when unlisted or NULL."""
    return F.coalesce(map_values(col, {r: i for i, r in enumerate(routes)}), F.lit(default))


def snap_to_label(score: Column | str, labels: Sequence[float]) -> Column:
    """Nearest label to a score; on a tie the lower label wins."""
    s = F.col(score) if isinstance(score, str) else score
    ordered = sorted(float(v) for v in labels)
    out = F.lit(ordered[-1])
    # walk from the top: a score at or below the midpoint of two neighbours goes to the lower one
    for lo, hi in reversed(list(zip(ordered[:-1], ordered[1:]))):
        out = F.when(s <= F.lit((lo + hi) / 2.0), F.lit(lo)).otherwise(out)
    return F.when(s.isNull(), F.lit(None).cast("double")).otherwise(out)


def equal_width_bin(x: Column | str, lo: Column, hi: Column, bins: int = 10) -> Column:
    """0-based right-closed equal-width bin of ``x`` over ``[lo, hi]``.

    Bin b covers ``(lo + b*w, lo + (b+1)*w]`` with ``w = (hi - lo) / bins``; ``lo`` itself
    is in bin 0 and ``hi`` in the last bin.  When ``lo == hi`` every value is in bin 0.
    NULL has no bin.
    """
    v = (F.col(x) if isinstance(x, str) else x).cast("double")
    width = (hi.cast("double") - lo.cast("double")) / F.lit(float(bins))
    raw = F.ceil((v - lo.cast("double")) / width) - 1
    inside = F.when(hi == lo, F.lit(0)).otherwise(F.greatest(F.lit(0), F.least(F.lit(bins - 1), raw)).cast("int"))
    return F.when(v.isNotNull(), inside)
