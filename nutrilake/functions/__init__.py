"""Column expressions for lenient parsing, text cleaning and classification."""
