"""Column-level functions: payload decoding, encoding and text normalisation."""
