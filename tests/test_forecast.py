"""Predictions held against later weeks, and the factors of single customers."""

import datetime as dt

import pytest
from churnwise.operators.models import ForestSettings

KEYS = ["company_id", "customer_id"]
SMALL = ForestSettings(num_trees=5, max_depth=6)


def test_forests_stay_bounded_as_rows_grow():
    settings = ForestSettings(max_leaves=1000)
    assert [settings.for_rows(n).min_rows_per_leaf for n in (0, 1000, 1001, 1_000_000)] == [1, 1, 2, 1000]
