"""Column-level functions: every helper takes and returns ``pyspark.sql.Column``."""
