"""roadpulse: traffic-incident analytics on Spark.

Reads traffic-desk posts (archived timeline pages and the live feed), classifies
them with ordered text rules, collapses repeated updates into distinct
accidents, ranks places and roads per city and period, pairs accidents with
their clearances and measures how long they take to clear.  Every job is a
DataFrame plan; live jobs are Structured Streaming queries over the same
expressions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
