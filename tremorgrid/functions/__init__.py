"""Column functions. All except those in ``compound`` use only Spark's built-in expressions.

Arguments are column names or SQL expression strings. Functions ending in ``_sql`` return a SQL string for use in a
larger expression; the others return a ``Column``. None depends on the session time zone or on ANSI mode.
"""
