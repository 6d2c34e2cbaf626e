"""Column builders: tokenizers, similarity formulas, station fields and hashing."""
