"""Column functions: money text, book dates, rounding and display formatting.

They build JVM-side expressions only, so they stay inside whole-stage code generation.
"""
