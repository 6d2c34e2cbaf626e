"""simtrend: document comparison and station temperature trends on Spark.

The library is a set of DataFrame -> DataFrame functions:

* ``sources``   reads the raw tables and text folders, and writes result lines.
* ``functions`` builds column expressions: tokenizers, station field splitting,
  similarity formulas and SimHash bits.
* ``operators`` composes those into table-scale operators: term counts, pair
  statistics, similarity search, station parsing and time-window trends.
* ``plans``     wires operators to the named tables into ready-to-run jobs.
* ``streaming`` runs the incremental jobs with Structured Streaming.

Operators never create a session and never collect data to the driver.
"""

__version__ = "0.1.0"
