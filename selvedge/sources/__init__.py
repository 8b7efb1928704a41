"""I/O for input files, lakehouse tables, scratch space and synthetic feeds."""
