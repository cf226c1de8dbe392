"""Data quality checks for values the conversion drops or misclassifies, with suggested fixes."""
