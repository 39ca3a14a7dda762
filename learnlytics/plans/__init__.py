"""Declarative report plans: definitions of joined entities, columns, aggregations, conditions,
filters and sorting, applied as DataFrame calls."""
