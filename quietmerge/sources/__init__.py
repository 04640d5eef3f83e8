"""I/O for stored tables, CSV deliveries, output folders and scratch space."""
