"""Column expressions shared by the operators: text repair, XML access, vector maths, URLs."""
