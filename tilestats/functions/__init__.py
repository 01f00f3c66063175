"""Column expressions built from native Spark functions.

Arguments are column names or SQL expressions. Formulas are written as SQL strings because they read like mathematical
notation and need a single JVM call, whereas the Column API needs one call per operator.
"""
