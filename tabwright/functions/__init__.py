"""Column expressions: they work row by row inside the JVM and never start a job."""
