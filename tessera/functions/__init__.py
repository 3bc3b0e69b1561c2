"""Column-level helpers: seeded randomness, activations, scores and tensor arrays."""
