"""Column expressions: everything here builds a pyspark Column and runs JVM-side."""
