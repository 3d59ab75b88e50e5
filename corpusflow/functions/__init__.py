"""Column expressions for row-level transformations.

Builders whose names end in ``_sql`` take and return Spark SQL strings, so that DataFrame jobs and
SQL function bodies can share the same logic.
"""
