"""Sources and sinks: input files, the topic, the lake, stored tables and the warehouse."""
