"""DataFrame-in, DataFrame-out operators of the calculation engine."""
