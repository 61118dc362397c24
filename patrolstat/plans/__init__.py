"""The jobs. Each module holds DataFrame-to-DataFrame functions, wrappers
that read a folder of project tables, and reference SQL (DuckDB dialect,
over the tables registered as views under their own names) stating what
the job returns."""
