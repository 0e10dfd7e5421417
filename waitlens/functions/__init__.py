"""Column expressions: JVM-side derivations used across the queries."""
