"""Column expressions used across the package (all JVM-side built-ins)."""
