"""Sources and sinks: line files, delivery bodies, envelope files, lane folders and the cold archive."""
