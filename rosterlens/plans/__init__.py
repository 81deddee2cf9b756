"""Jobs: one function per query, taking (spark, tables_dir, **parameters) and reading the tables it needs."""
