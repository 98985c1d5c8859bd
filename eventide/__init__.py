"""eventide: event analytics on Spark.

Clickstream analytics (hot products per sliding window, shopper and product
profiles, interest scores), time and count windows, running aggregates,
message routing, text and JSON processing, SQL over views, and replay-safe
loading into files, cell tables, key-value hashes and message tables. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code plans for batch tables and, where the operator
allows it, Structured Streaming.
"""

__version__ = "0.1.0"
