"""Data profiling: shape, missing values, summary statistics, frequencies, box plots and categorical encoding."""
