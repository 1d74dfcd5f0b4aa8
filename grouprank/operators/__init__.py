"""DataFrame operators: windows, metrics, features, encoders, imputation, schema, screening, sampling, ranking."""
