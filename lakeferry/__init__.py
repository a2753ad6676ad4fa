"""Contract-driven ingestion into a bronze, silver and gold data lake, built on PySpark."""
