"""Column expressions: parsing, time arithmetic and statistics. Nothing here runs a job."""
