"""Column expressions shared by the operators. None of them perform I/O or trigger a shuffle."""
