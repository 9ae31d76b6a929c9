"""Column expressions: rounding, ratios, growth, labels and fingerprints."""
