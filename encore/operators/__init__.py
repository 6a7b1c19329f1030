"""DataFrame-to-DataFrame operators: cleaning, profiling, sampling, features,
models, evaluation and snapshot merging."""
