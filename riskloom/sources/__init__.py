"""Data sources and sinks: table schemas, file I/O, the payment feed and tables with upsert support."""
