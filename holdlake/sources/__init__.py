"""File I/O for input tables, landing directories, stored tables and sinks."""
