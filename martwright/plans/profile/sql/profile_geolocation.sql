SELECT * EXCLUDE (table_name) FROM report_rows
WHERE table_name = 'raw_geolocation'
    AND (section <> 'counts' OR column_name IN ('geolocation_city', 'geolocation_state'))
UNION ALL
SELECT 'duplicates', string_agg(column_name, ',' ORDER BY position), 'extra_rows',
    (SELECT count(*) FROM points) - (SELECT count(*) FROM distinct_points), NULL
FROM source_columns WHERE table_name = 'raw_geolocation'
