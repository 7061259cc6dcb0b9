"""Reports and jobs composed from the operators; each query takes (spark, data_dir)."""
