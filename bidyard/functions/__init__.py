"""Column expressions: safe parsing, label normalisation, binning and price classes."""
