"""Native column expressions. Each takes and returns columns and is evaluated in the JVM."""
