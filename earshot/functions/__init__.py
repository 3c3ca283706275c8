"""Column expressions that use only built-in Spark functions, so they support batch and streaming DataFrames."""
