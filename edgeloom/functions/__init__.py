"""Column expressions and naming utilities. All expressions run inside the JVM."""
