"""Jobs built from the operators: feature build, data quality, profiling, evaluation, training."""
