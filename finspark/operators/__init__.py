"""Reusable ``DataFrame -> DataFrame`` operators.

Filters and predicates, joins and lookups, aggregations and reshaping, running totals,
ordering and positions, and user-supplied measures and row maps.
"""
