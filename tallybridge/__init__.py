"""Monthly indicator reporting on Spark, from wide source views to a reporting server."""

__version__ = "0.1.0"
