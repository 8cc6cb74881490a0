"""Sources and sinks: table loading, delimited and LIBSVM text, Parquet, catalog and cells."""
