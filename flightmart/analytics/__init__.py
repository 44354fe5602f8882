"""Timetable, aircraft rotation and route network analytics, plus approximate aggregations."""
