"""Generic DataFrame -> DataFrame operators: loading, cleaning, modelling,
features, quality checks, profiling and missingness analysis."""
