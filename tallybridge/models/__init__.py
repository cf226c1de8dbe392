"""Small statistical models, fitted and applied with Spark aggregations."""
