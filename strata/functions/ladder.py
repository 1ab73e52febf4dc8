"""Position of a value in an ordered list, and constant lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import group_key


def ladder_rank(col: Column, ladder: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``ladder``, compared like groups; 0 if absent.

    NULL also gives 0.
    """
    keys = F.array(*[group_key(F.lit(v)) for v in ladder])
    return F.coalesce(F.array_position(keys, group_key(col)).cast("int"), F.lit(0))


def lookup(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact, case-sensitive lookup of ``col`` in a constant map, with a fallback."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, col), F.lit(default))
