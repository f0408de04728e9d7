"""Column expressions shared by the operators: lenient number parsing,
tokenisers, time parsing and the portable shingle hash."""
