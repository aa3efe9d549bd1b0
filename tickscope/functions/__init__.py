"""Column expressions for numbers, timestamps, statistical moments and CSV text."""
