"""Column expressions shared by the operators. All are evaluated entirely in the JVM."""
