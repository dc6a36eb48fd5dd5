"""Sources for reading keyed records and lookup data from files and databases."""
