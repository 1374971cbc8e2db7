"""Column expressions shared by the operators (dates, numbers, names)."""
