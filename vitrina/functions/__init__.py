"""Column expressions shared by the operators: platform tagging, segment
rules, text cleaning and rounding.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
