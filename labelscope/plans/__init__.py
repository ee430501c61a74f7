"""Jobs built from the operators, and the named queries over a data folder."""
