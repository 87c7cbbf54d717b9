"""Column-level expression builders.

Most return Spark SQL strings rather than ``Column`` objects: tables have hundreds of columns, and
building one ``selectExpr`` is much cheaper than making thousands of JVM calls.
"""
