"""Learning analytics on Spark: portal activity logs, student marts and a staff skill graph."""

__version__ = "0.1.0"
