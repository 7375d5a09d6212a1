"""Jobs: read the stored tables from a folder, run the operators, return or write results."""
