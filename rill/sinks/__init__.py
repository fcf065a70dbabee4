"""Writers: CSV folders, registered tables, JDBC tables and keyed tables."""
