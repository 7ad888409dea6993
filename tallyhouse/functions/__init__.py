"""Column expressions for JSON, time, numbers and names. All of them run inside the JVM."""
