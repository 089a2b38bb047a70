"""Sources and sinks: input schemas, feed and boundary parsers, CSV import and export, and table storage."""
