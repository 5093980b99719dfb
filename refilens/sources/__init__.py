"""Reading, landing and publishing tables: schemas, CSV landing, run outputs and exports."""
