"""Ready-to-run jobs; each batch job takes (spark, tables_dir) and returns a DataFrame."""
