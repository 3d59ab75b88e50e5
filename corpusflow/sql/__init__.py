"""SQL functions that expose the eleven lookups and return JSON documents.

    register_registry_functions(companies, officers, filings)
    spark.sql("SELECT get_company_officers(company_number => '00012345', items_per_page => 5)")

The functions accept literals or columns. Their bodies are correlated subqueries that Spark rewrites
as joins, so calling one on a column runs a distributed job over the distinct arguments rather than
a per-row lookup. A failed lookup returns ``{"error": ...}`` without failing the statement.

With a ``warehouse``, the functions' lookup tables and indexes are persisted there once, and any
session can call ``<schema>.<function>``. Without one, the functions are session-scoped. In both
cases, re-register the functions after the source tables change.
"""

from corpusflow.sql.market import register_market_functions
from corpusflow.sql.registry import register_registry_functions
from corpusflow.sql.web import register_web_functions

__all__ = [
    "register_market_functions",
    "register_registry_functions",
    "register_web_functions",
]
