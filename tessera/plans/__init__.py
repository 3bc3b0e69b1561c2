"""Named jobs over the catalogue tables; each is a function of (spark, data_dir)."""
