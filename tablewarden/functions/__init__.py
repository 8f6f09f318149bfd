"""Column expressions composed of Spark built-in functions. Inputs are column names or SQL expressions."""
