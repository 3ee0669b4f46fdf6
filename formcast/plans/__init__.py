"""The jobs. Each module holds pure DataFrame functions plus ``run_*`` jobs
that take (spark, source_dir), read the landed tables, and store or return
their result. ``*_sql`` modules hold the DuckDB SQL the tests check them with."""
