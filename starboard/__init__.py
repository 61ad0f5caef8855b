"""Load a job board's JSON exports into a star schema with Spark, then audit, repair and analyse it."""
