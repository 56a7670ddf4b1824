"""Writers of reports: Parquet and CSV folders, localized CSV files, temporary
views, catalog tables and JDBC tables."""
