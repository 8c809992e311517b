"""Sources and sinks: tables, topics, files and the event generator."""
