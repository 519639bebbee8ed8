"""Reports for the fraud team. Each takes DataFrames as input and returns a DataFrame."""
