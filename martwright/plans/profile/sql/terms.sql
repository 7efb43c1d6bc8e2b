-- The terms that the statements of the profiling jobs share.
WITH
column_counts AS (
    SELECT table_name, column_name, position, c.data_type, count(row_seq) AS n_rows,
        count(value) AS non_null, n_rows - non_null AS nulls, count(DISTINCT value) AS n_unique,
        n_unique = non_null AND nulls < 2 AS is_unique
    FROM source_columns c LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, position, c.data_type
),
frequencies AS (
    SELECT table_name, column_name, value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value)
            AS position
    FROM source_cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
),
numeric_statistics AS (
    SELECT table_name, column_name, count(number) AS count, avg(number) AS mean,
        if(isfinite(mean), stddev_samp(number), NULL) AS std, min(number) AS min,
        quantile_cont(number, 0.25) AS p25,
        quantile_cont(number, 0.5) AS p50, quantile_cont(number, 0.75) AS p75, max(number) AS max
    FROM source_columns c LEFT JOIN source_cells USING (table_name, column_name)
    WHERE c.data_type NOT IN ('string', 'timestamp_ntz') GROUP BY ALL
),
order_statistics AS (
    SELECT column_name, non_null AS count, n_unique,
        if(data_type = 'timestamp_ntz', value[:19], value) AS top, f.n_rows AS freq
    FROM column_counts
    LEFT JOIN (SELECT * FROM frequencies WHERE position = 1) f USING (table_name, column_name)
    WHERE table_name = 'raw_orders'
),
charts (table_name, column_name, bins) AS (
    VALUES ('raw_order_payments', 'payment_installments', 30),
        ('raw_order_payments', 'payment_value', 30),
        ('raw_order_items', 'price', 50),
        ('raw_order_items', 'freight_value', 50),
        ('raw_products', 'product_description_lenght', 50),
        ('raw_products', 'product_photos_qty', 30),
        ('raw_products', 'product_weight_g', 50),
        ('raw_products', 'volume', 50)
),
charted AS (
    SELECT column_name, number FROM source_cells
    UNION ALL
    SELECT 'volume', product_length_cm::DOUBLE * product_height_cm * product_width_cm
    FROM raw_products
),
chart_ranges AS (
    SELECT table_name, column_name, bins, if(min(number) = max(number), 0.5, 0) AS margin,
        coalesce(min(number) - margin, 0) AS lo, coalesce(max(number) + margin, 1) AS hi
    FROM charts LEFT JOIN charted USING (column_name) GROUP BY table_name, column_name, bins
),
chart_bins AS (
    SELECT *, bin * ((hi - lo) / bins) + lo AS bin_lo,
        if(bin = bins - 1, hi, (bin + 1) * ((hi - lo) / bins) + lo) AS bin_hi
    FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM chart_ranges)
),
histograms AS (
    SELECT table_name, b.column_name, bin, bin_lo, bin_hi, count(number) AS n_values
    FROM chart_bins b LEFT JOIN charted v ON b.column_name = v.column_name
        AND number >= bin_lo AND number < if(bin = bins - 1, 'infinity'::DOUBLE, bin_hi)
    GROUP BY ALL
),
-- The rows that a report may have about any single column.
report_rows (table_name, section, column_name, metric, value_num, value_text) AS (
    SELECT table_name, 'info', column_name, unnest(['non_null', 'nulls']),
        unnest([non_null, nulls])::DOUBLE, NULL::VARCHAR
    FROM column_counts
    UNION ALL
    SELECT table_name, 'describe', column_name,
        unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
        unnest([count, mean, std, min, p25, p50, p75, max]), NULL
    FROM numeric_statistics
    UNION ALL
    SELECT 'raw_orders', 'describe', column_name, unnest(['count', 'n_unique', 'freq', 'top']),
        unnest([count, n_unique, freq]), unnest([NULL, NULL, NULL, top])
    FROM order_statistics
    UNION ALL
    SELECT table_name, 'unique', column_name, 'is_unique', is_unique::DOUBLE, NULL
    FROM column_counts
    UNION ALL
    SELECT table_name, 'counts', column_name, value, n_rows, NULL FROM frequencies
    UNION ALL
    SELECT table_name, 'histogram', column_name, bin::VARCHAR, n_values, NULL FROM histograms
)
