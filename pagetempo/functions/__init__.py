"""Column expressions. All use built-in Spark functions, so they are evaluated entirely in the JVM."""
