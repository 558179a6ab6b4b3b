"""Jobs over the shop and college tables, each a function of (spark, data_dir)."""
