"""Column expressions for strict parsing of timestamps, numbers, JSON and tag labels."""
