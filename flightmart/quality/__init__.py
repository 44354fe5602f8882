"""Data quality checks for delivered files, raw and cleaned flights, and star schema keys."""
