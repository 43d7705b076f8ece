"""DataFrame -> DataFrame building blocks: records, profiling, splits, features, models, training."""
