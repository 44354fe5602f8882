"""Models of delay, flight duration and traffic. Flights are aggregated before any iterative fitting."""
