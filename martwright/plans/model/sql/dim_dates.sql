WITH calendar AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM source_cells WHERE table_name = 'raw_orders'
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS "date", year(d)::INTEGER AS "year",
    quarter(d)::INTEGER AS "quarter", month(d)::INTEGER AS "month",
    date_trunc('week', d)::DATE AS week_start, isodow(d)::INTEGER AS iso_weekday,
    isodow(d) >= 6 AS is_weekend
FROM calendar
