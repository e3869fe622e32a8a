"""Column and DataFrame transforms shared by batch and streaming jobs.

Every function here is a pure ``DataFrame -> DataFrame`` (or ``Column``)
transform built from Spark's built-in expressions, so it stays inside
whole-stage code generation and works unchanged on streaming DataFrames.
"""
