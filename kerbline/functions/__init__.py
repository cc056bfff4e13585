"""Column expressions shared by the operators: time arithmetic and text parsing and formatting."""
