"""tidewater: DataFrame operators and jobs for logs, events and message streams.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch tables and Structured
Streaming queries. Jobs in :mod:`tidewater.plans` wire operators to tables.
"""

__version__ = "0.1.0"
