"""Data quality checks for raw trips and saved reports. Each returns a DataFrame instead of failing the run."""
