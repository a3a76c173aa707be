"""Column-level functions (pure expressions, evaluated inside whole-stage codegen)."""
