"""Column builders: dates, nested JSON values and message encoding."""
