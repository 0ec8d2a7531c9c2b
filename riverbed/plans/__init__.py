"""End-to-end jobs over a tables folder (one ``<table>.parquet`` per table),
each a function of (spark, tables_dir) returning its result DataFrame."""
