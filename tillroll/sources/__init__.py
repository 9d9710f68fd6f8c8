"""Reading and writing invoice-line CSV files and saved reports; shared folders."""
