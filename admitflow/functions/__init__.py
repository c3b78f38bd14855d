"""Column expressions shared by the operators: missing values, mixed dates, exact rounding, hashing."""
