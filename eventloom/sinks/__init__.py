"""Tables the loads write: keyed Parquet tables, the change-log table, JDBC."""
