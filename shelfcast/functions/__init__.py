"""Column expressions shared by the operators (rounding, calendars, labels)."""
