"""Column expressions: labels, scores, rounding, text, time and distance."""
