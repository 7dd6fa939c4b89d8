"""Column functions: text cleaning, parsing, lookups and geometry.

All are Spark SQL expressions, so they run inside whole-stage code
generation with no Python worker.
"""
