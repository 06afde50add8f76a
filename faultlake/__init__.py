"""Load, audit and report on the results of fault-injection tests with Apache Spark."""

__version__ = "0.1.0"
