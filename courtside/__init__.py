"""courtside: basketball results ETL and analytics on Apache Spark.

Raw endpoint responses are landed as bronze, flattened into typed stored
tables (games, team comparisons, player lines), audited per ingest run and
aggregated into per-player season statistics.  Every job is a DataFrame plan;
nothing is collected to the driver.
"""

__version__ = "0.1.0"
