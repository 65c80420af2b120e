"""DuckDB reference SQL for the archive queries. Coverage is partial because DuckDB cannot read tar files."""

PENDING_MONTHS = """
    SELECT archive_year, archive_month, count(*) AS n_archives
    FROM archives ANTI JOIN landed_months USING (archive_year, archive_month) GROUP BY ALL"""
