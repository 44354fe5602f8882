"""Reports on carriers, airports and routes."""
