"""Schema definitions, input table readers and atomic writers."""
