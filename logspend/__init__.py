"""logspend: measure and cut the cost of logs on Spark.

Raw log lines of mixed formats are classified into verdicts (source, level,
flags, repeat signature, query class), then priced and filtered by shipping
policies: ship everything, drop probes and debug, suppress repeats, sample,
or route to a hot index, a cold hour-partitioned archive, or nowhere.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
