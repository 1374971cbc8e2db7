"""Operators for preparing text corpora: deduplication, filtering, scoring, packing and search.

Each module holds one operator with its own docstring; `jobs` applies them to
whole tables with production parameters.
"""
