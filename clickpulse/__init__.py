"""clickpulse: clickstream KPIs for an online shop on Apache Spark.

Each KPI is a plain DataFrame -> DataFrame function.  The same function backs a
batch backfill over landed events and a Structured Streaming query over the
event topic, so both paths agree by construction.

Subpackages
-----------
functions   column expressions shared by the operators (step flags, safe ratios,
            epoch-aligned buckets, deterministic random draws)
sources     table reads, topic decode/encode, the KPI write log and sinks
operators   the KPIs, dashboard reports, data-quality checks and the
            distributed traffic generator
streaming   Structured Streaming runners, the keyed changelog store
plans       named jobs: read a table folder, run operators, return a DataFrame
"""

__version__ = "0.1.0"
