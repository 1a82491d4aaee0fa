"""Sources and sinks: typed schemas, table reads and versioned table publishing, landed-file loads."""
