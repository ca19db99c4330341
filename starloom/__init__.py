"""starloom: dimensional analytics on Spark.

Builds a star schema (surrogate-keyed dimensions, a generated calendar and an
order-line fact) from normalised operational tables, checks it for missing and
duplicate keys, derives display names, relationships and measures from naming
conventions, answers measure queries by any dimension attribute, and publishes
a queryable data dictionary. Everything runs as DataFrame jobs.
"""

__version__ = "0.1.0"
