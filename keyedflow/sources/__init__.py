"""Sources and sinks: tables, text files, in-memory collections, streams."""
