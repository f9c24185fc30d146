"""I/O for CSV folders, stored tables, versioned outputs and scratch space."""
