"""Column expressions. Every function here maps Columns to a Column and stays JVM-side."""
