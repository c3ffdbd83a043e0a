"""DataFrame-to-DataFrame operators: cleaning, profiling, chart features,
survival analysis, model features and metrics, text vectors and clustering."""
