SELECT row_seq, column_name, raw_text, if(is_valid, value, NULL)::TIMESTAMP AS parsed,
    CASE WHEN value IS NULL THEN 'missing' WHEN is_valid THEN 'ok' ELSE 'invalid' END AS status
FROM record_cells WHERE source_name = 'raw_orders' AND data_type = 'timestamp_ntz'
