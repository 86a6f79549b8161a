"""Writers: staging and error tables, append-only targets, JSON Lines and JDBC."""
