"""Jobs: sources, transforms and sinks composed in dependency order."""
