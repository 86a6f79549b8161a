"""recordflow: load delimited text deliveries into validated tables and render JSON documents.

The library is a set of DataFrame-in, DataFrame-out operators (``operators``,
``functions``), readers and writers (``sources``, ``sinks``), batch jobs that compose
them for the school records feeds (``plans``) and continuous loads
(``streaming``).  All heavy work runs as Spark jobs: scans, joins, aggregations
and windows; no record passes through the Python driver.
"""

__version__ = "0.1.0"
