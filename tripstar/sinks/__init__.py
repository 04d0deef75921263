"""Writers: Parquet tables created once or appended, JSON Lines, JDBC."""
