"""Equipment failure-log analytics on Spark.

Landed failure logs, sensor-to-equipment maps and equipment registers are parsed into typed raw
tables, joined into one failure fact and summarised: total failures, the equipment that fails most,
average failures per equipment group, sensor rankings and many operational reports around them.

Sub-packages:

* ``sources``    readers for landed tables and files (text, CSV, JSON)
* ``functions``  column expressions: log-line fields, id parsing, UTC time parts
* ``operators``  DataFrame -> DataFrame transforms: typing, joins, aggregates, rankings, reports
* ``plans``      jobs that read and write the lake: ingests, fact publish, refresh, SQL analysis
* ``streaming``  Structured Streaming versions of the ingest and the failure questions
"""

__version__ = "0.1.0"
