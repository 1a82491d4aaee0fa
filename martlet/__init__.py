"""martlet: a retail sales mart built from reusable Spark DataFrame operators.

The package loads landed retail files into typed tables, keeps type-2 history
of customers, products, categories and departments, joins each order line to
the versions valid when the order was placed, maintains the sales fact
incrementally or from streams, checks data quality and reports on the star
schema.  Every step is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
