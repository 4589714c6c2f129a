"""Generic DataFrame operators, parameterised by columns and rules."""
