"""Column expressions and the campaign rules they apply."""
