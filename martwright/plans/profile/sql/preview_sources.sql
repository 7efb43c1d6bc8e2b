SELECT table_name,
    dense_rank() OVER (PARTITION BY table_name ORDER BY row_seq)::INTEGER AS position,
    column_name, if(data_type = 'string', value, NULL) AS value_text, number AS value_num,
    moment AS value_ts
FROM source_cells WHERE table_name <> 'raw_translation' QUALIFY position <= 5
