"""contrail: a PySpark batch and streaming analytics library for airline flight operations.

Raw CSV files of carriers, airports and scheduled flights are loaded into typed bronze
tables, cleaned and enriched into a silver flight fact, and published as gold dimensions
and punctuality reports. Every job is a lazy DataFrame plan so that Catalyst can prune
columns, push filters into the Parquet scan and pick the join strategy.

Sub-packages:

* ``sources``   - reading input tables, landed CSV lines and catalog tables; writing tables.
* ``functions`` - Column expressions: timestamps, calendar keys, labels, exact rounding.
* ``operators`` - reusable DataFrame -> DataFrame steps: cleaning, lookups, quality
  checks, sketches, aircraft rotations, graph algorithms and models.
* ``plans``     - the table-building jobs and the reports built from them.
* ``streaming`` - incremental jobs over files as they land.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
