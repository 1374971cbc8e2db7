"""Feature display labels as a column expression."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.profiles import DISPLAY_NAMES


def display_name(col: Column, mapping: dict | None = None) -> Column:
    """Display label of a feature name; names without a label pass through."""
    mapping = DISPLAY_NAMES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col), col)
