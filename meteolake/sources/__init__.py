"""Data sources and sinks: topics, the lake, stored tables and the serving database."""
