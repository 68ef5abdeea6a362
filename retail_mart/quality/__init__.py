"""Data quality checks that report source data issues and how the warehouse handled them."""
