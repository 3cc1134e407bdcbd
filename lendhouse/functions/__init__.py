"""Column expressions that clean, type and compare values without leaving the JVM."""
