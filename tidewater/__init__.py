"""tidewater: batch and streaming ETL jobs written as plain Spark DataFrame code.

The package is organised by what the code does:

* ``sources``   -- readers and writers for files, tables, JDBC and topics
* ``functions`` -- column expressions (parsing, cleaning, masking, formats)
* ``operators`` -- reusable DataFrame-to-DataFrame operators (cleansing,
  joins, aggregation, slowly changing dimensions, change logs, skew)
* ``plans``     -- the business jobs (fleet, insurance, retail, transactions,
  web logs, web users, quotes, documents, social graph, format round trips)
* ``streaming`` -- Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
