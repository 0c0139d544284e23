"""Column expressions, plus two small Python helpers that run on the executors."""
