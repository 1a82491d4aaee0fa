"""Reusable DataFrame operators: deduplication, type-2 history, point-in-time joins,
incremental maintenance, aggregation and data-quality checks."""
