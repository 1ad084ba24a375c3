"""Column expressions: rounding and display, labels, names, periods and intervals."""
