"""Table-scale operators built from Spark's own expressions."""
