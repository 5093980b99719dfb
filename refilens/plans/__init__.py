"""Jobs over a folder of source tables, composed from the operators."""
