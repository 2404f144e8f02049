"""paylens: compensation analytics as composable Spark DataFrame operators.

The library loads and cleans pay records, then reports mean pay by age,
experience, education and role, pay gaps and representation between groups,
the best- and worst-paid roles, pay progression across cohorts, data-quality
profiles, and streaming versions of the main reports.  Every operator takes a
DataFrame and column names and returns a lazy DataFrame built from Spark's
built-in functions, so Catalyst plans and optimizes the whole query.
"""

from paylens.schema import PAY_COLUMNS, PAY_RECORD_SCHEMA

__all__ = ["PAY_COLUMNS", "PAY_RECORD_SCHEMA"]
