"""Match social media users by shared vocabulary using Apache Spark."""

__version__ = "0.1.0"
