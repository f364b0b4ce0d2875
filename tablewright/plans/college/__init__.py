"""College pipelines: normalize three raw tables into five, with data quality checks, reports and models."""
