"""Job descriptions and the end-to-end batch jobs built from them."""
