"""DataFrame-to-DataFrame operators, written to scale out and to survive skewed keys."""
