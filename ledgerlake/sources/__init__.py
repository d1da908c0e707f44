"""Sources and sinks: Parquet, CSV, JDBC and message-queue records."""
