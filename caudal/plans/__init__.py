"""Jobs: composite plans over the landed tables, each a function of (spark, data folder)."""
