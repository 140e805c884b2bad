"""Generic DataFrame operators: profiling, shares, de-duplication, quantiles and graphs."""
