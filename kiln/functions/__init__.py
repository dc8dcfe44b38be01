"""Column expressions. Every function returns a ``Column`` built from Spark built-ins,
so the work stays inside whole-stage code generation."""
