"""Column-level helpers that build JVM-side expressions."""
