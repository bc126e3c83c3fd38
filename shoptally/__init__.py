"""Load e-commerce events into a keyed store and count active users with Apache Spark."""

__version__ = "0.1.0"
