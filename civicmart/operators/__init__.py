"""Generic DataFrame operators, parameterized by column name, with no service request logic."""
