SELECT source_name, position, count(*) - count(value) AS n_null,
    count(*) FILTER (value SIMILAR TO '-?[0-9]{1,18}') AS n_integer,
    count(*) FILTER (value SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') - n_integer
        AS n_fraction,
    count(value) - n_integer - n_fraction AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_fraction = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM record_cells GROUP BY source_name, position
