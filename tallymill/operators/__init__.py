"""Generic DataFrame transformations, parameterized by column name so they work on any table."""
