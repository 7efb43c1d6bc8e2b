SELECT * FROM distinct_points
