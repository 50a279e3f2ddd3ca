"""Raw retail landings to clean silver tables, a gold star schema and reports, on Spark."""
