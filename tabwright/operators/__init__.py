"""Generic DataFrame transformations with configurable column names."""
