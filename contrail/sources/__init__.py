"""Sources and sinks: input tables, landed CSV lines, catalog tables."""
