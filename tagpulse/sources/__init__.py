"""Sources and sinks: stored tables, the topic (or its file stand-in), JSON reports."""
