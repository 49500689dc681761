"""Column expressions and their supporting numeric kernels."""
