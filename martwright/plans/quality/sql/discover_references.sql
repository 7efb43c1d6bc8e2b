WITH held AS (
    SELECT table_name, column_name, data_type, value, count(*) AS n,
        count(*) OVER own AS n_values, sum(count(*)) OVER own AS n_rows
    FROM source_cells WHERE value IS NOT NULL AND data_type IN ('string', 'bigint')
    GROUP BY table_name, column_name, data_type, value
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
    p.column_name AS parent_column, max(c.n_values) AS child_values,
    max(p.n_values) AS parent_values, count(*) AS shared_values,
    count(*) / max(c.n_values) AS containment, sum(c.n)::BIGINT AS matched_rows,
    max(p.n_values / p.n_rows) AS parent_uniqueness
FROM held c JOIN held p USING (data_type, value) WHERE c.table_name <> p.table_name GROUP BY ALL
