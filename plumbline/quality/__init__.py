"""Data quality checks for every layer, their result history, and the quality gate that runs before publishing."""
