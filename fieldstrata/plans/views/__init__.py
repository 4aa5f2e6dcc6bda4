"""DuckDB views shared by the queries' SQL statements."""
