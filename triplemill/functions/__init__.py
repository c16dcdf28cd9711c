"""Column expressions for terms, escapes, text, dates and coordinates. All of them run in the JVM."""
