"""Column expressions. All use Spark built-ins, except for the three Arrow UDFs that parse CSV fields."""
