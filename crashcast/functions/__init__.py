"""Row-level column expressions, evaluated lazily in the JVM."""
