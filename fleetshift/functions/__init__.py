"""Column expressions and plan fragments shared by the operators."""
