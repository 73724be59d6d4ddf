"""DataFrame operators: profiling, features, splits, training, versions."""
