"""Column expressions: cost, rounding, ratios, labels and calendar helpers."""
