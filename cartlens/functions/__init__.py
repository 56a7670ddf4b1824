"""Column expressions shared by the operators: time parsing, number parsing,
aggregate measures and display labels. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
