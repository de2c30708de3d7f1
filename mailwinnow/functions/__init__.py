"""Column expressions for text. All of them run in the JVM and treat null as an empty string."""
