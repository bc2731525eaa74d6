"""Column expressions shared by the operators: payload checks, typed parsing, dates and ratios."""
