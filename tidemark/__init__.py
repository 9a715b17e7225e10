"""tidemark: event-time profiling of JSON event streams on Spark.

Decode JSON messages against a declared schema, assign events to tumbling
or sliding event-time windows, and compute counts, distinct and duplicate
counts, amount statistics, pivots and crosstabs -- on bounded tables and on
Structured Streaming queries alike, driven by declarative job descriptions.
"""

__version__ = "0.1.0"
