"""Reading the raw tables and files, and writing sinks and catalog tables."""
