"""Star-schema loading, auditing and analytics for music streaming logs, on Apache Spark."""

__version__ = "0.1.0"
