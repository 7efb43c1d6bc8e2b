WITH pairs AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent
    FROM source_columns a JOIN source_columns b USING (table_name)
    WHERE a.column_name <> b.column_name AND table_name <> 'raw_translation'
),
cells AS (SELECT * REPLACE (if(number = 0, '0', value) AS value) FROM source_cells),
combinations AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent, a.value,
        b.value AS dependent_value, count(*) AS n
    FROM cells a JOIN cells b USING (table_name, row_seq)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
),
determined AS (
    SELECT table_name, determinant, dependent, value, sum(n) AS total, max(n) AS most
    FROM combinations GROUP BY ALL
)
SELECT table_name, determinant, dependent, coalesce(sum(total), 0)::BIGINT AS n_rows,
    count(value) AS n_groups, count(*) FILTER (most < total) AS n_conflicts,
    coalesce(sum(total - most), 0)::BIGINT AS n_violations, sum(most) / sum(total) AS strength
FROM pairs LEFT JOIN determined USING (table_name, determinant, dependent) GROUP BY ALL
