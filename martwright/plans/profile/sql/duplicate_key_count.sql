SELECT string_agg(column_name, ',' ORDER BY position) AS key_columns,
    (SELECT count(*) FROM points) - (SELECT count(*) FROM distinct_points) AS duplicates
FROM source_columns WHERE table_name = 'raw_geolocation'
