"""botsieve: bot detection for advertising click and view logs on Spark.

Every job is a plain function from DataFrames to a DataFrame, shared by batch
tables and Structured Streaming. Sub-packages:

* ``sources``   -- readers for the landed tables, the Kafka topic and JSON-line files
* ``functions`` -- column expressions: decoding, counters, rules, time buckets
* ``operators`` -- windowed profiles, detection, blocklists, labels, rates, reports
* ``plans``     -- named jobs that read a table folder and return a result
* ``streaming`` -- streaming pipelines, idempotent sinks and keyed state
"""

from botsieve.config import DetectionConfig

__all__ = ["DetectionConfig"]
