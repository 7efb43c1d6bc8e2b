SELECT *, row_number() OVER (ORDER BY zip_code_prefix, city, state) AS position FROM locations
