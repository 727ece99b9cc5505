"""Generic DataFrame operators for profiling, splitting, encoding, modeling and evaluation."""
