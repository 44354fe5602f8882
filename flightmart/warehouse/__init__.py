"""Build the cleaned ``vuelos`` table and its star schema, and update them as corrections arrive."""
