"""Column expressions for parsing and classifying catalogue data. All of them run in the JVM."""
