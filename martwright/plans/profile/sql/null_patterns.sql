WITH patterns AS (
    SELECT table_name, row_seq,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (value IS NULL), '')
            AS null_columns
    FROM source_cells JOIN source_columns USING (table_name, column_name)
    WHERE table_name <> 'raw_translation' GROUP BY ALL
)
SELECT table_name, null_columns, count(*) AS n_rows FROM patterns GROUP BY ALL
