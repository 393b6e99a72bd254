"""Sources and sinks: stored tables, landed exchange messages, history pages, keyed JSON."""
