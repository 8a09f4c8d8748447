"""Reading the input tables and delimited text."""
