"""Issue-tracker documents to analysis tables, as Spark DataFrame jobs."""
