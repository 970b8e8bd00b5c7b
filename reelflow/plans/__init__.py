"""Named queries and end-to-end jobs; each query takes (spark, tables_folder)."""
