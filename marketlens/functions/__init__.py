"""Column-level helpers and the tail probabilities of the statistical tests."""
