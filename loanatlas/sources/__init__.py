"""Table sources and sinks: input folders and catalog namespaces."""
