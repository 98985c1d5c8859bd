"""Column-expression helpers: tokenizing, hashing, JSON, time and profile bands.

All of them return ``Column`` expressions built from Spark SQL built-ins, so
they run inside whole-stage generated code with no Python in the hot path.
"""
