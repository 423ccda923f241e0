"""Column expressions used by the jobs; all native Spark, no Python UDFs."""
