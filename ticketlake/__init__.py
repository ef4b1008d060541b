"""ticketlake: issue-tracker search results turned into analytics-ready tables on Spark.

The library reads paged search responses (fetched live or replayed from a landing area),
validates and flattens the nested issues into typed ticket rows, derives an employee table,
sets bad records aside with a reason, and merges the results into versioned Parquet tables or a
JDBC database, as a batch job or a Structured Streaming query.
"""

__version__ = "0.1.0"
