"""Column expressions shared by the operators: times, values, labels and text."""
