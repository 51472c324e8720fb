"""Product analytics, monitoring and A/B testing for a news feed and a messenger, on Apache Spark."""

__version__ = "0.1.0"
