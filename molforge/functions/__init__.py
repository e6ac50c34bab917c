"""Column-level helpers: SMILES tokens, bit strings, metric ratios, display fields."""
