"""Column expressions shared by the operators: cleaning, hashing and error measures."""
