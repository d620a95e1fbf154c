"""Column builders: every function takes and returns ``Column`` objects made of
built-in Spark expressions, so they stay inside whole-stage code generation."""
