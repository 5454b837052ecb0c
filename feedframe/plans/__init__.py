"""Complete jobs over landed tables, each a function of ``(spark, tables_dir)``."""
