"""A service-request warehouse and wait-time analytics on Apache Spark."""
