-- The terms that the statements of all jobs share.
WITH
first_orders AS (
    SELECT * EXCLUDE (row_seq) FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_seq) = 1
),
first_customers AS (
    SELECT * EXCLUDE (row_seq) FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1
),
first_sellers AS (
    SELECT * EXCLUDE (row_seq) FROM raw_sellers WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_seq) = 1
),
first_products AS (
    SELECT * EXCLUDE (row_seq) FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_seq) = 1
),
person_orders AS (
    SELECT * FROM first_orders JOIN first_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
points AS (
    SELECT row_seq, geolocation_zip_code_prefix AS zip_code_prefix,
        if(isnan(geolocation_lat), NULL, geolocation_lat) AS lat,
        if(isnan(geolocation_lng), NULL, geolocation_lng) AS lng,
        geolocation_city AS city, geolocation_state AS state
    FROM raw_geolocation
),
distinct_points AS (SELECT DISTINCT * EXCLUDE (row_seq) FROM points),
locations AS (
    SELECT zip_code_prefix, city, state, avg(lat) AS lat, avg(lng) AS lng FROM distinct_points
    WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY ALL
),
translations AS (
    SELECT * EXCLUDE (row_seq) FROM raw_translation
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY row_seq DESC) = 1
),
translated_products AS (
    SELECT p.* REPLACE (
        if(t.product_category_name IS NULL, p.product_category_name, product_category_name_english)
        AS product_category_name)
    FROM raw_products p
    LEFT JOIN translations t ON p.product_category_name = t.product_category_name
),
customer_dimension AS (
    SELECT c.* EXCLUDE (row_seq), lat, lng
    FROM (SELECT row_number() OVER (ORDER BY row_seq) AS customer_key, * FROM raw_customers
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq) = 1) c
    LEFT JOIN locations ON customer_zip_code_prefix = zip_code_prefix
        AND customer_city = city AND customer_state = state
),
seller_dimension AS (
    SELECT s.* EXCLUDE (row_seq), lat, lng
    FROM (SELECT row_number() OVER (ORDER BY row_seq) AS seller_key, * FROM raw_sellers
          QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY row_seq) = 1) s
    LEFT JOIN locations ON seller_zip_code_prefix = zip_code_prefix
        AND seller_city = city AND seller_state = state
),
product_dimension AS (
    SELECT row_number() OVER (ORDER BY row_seq) AS product_key,
        * EXCLUDE (row_seq) RENAME (product_name_lenght AS product_name_length,
                                    product_description_lenght AS product_description_length)
    FROM translated_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_seq) = 1
),
payment_totals AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS total_payment_value,
        max(payment_installments) AS payment_installments
    FROM raw_order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
latest_reviews AS (
    SELECT * FROM raw_order_reviews WHERE order_id IS NOT NULL
    QUALIFY review_answer_timestamp = max(review_answer_timestamp) OVER (PARTITION BY order_id)
),
review_scores AS (
    SELECT order_id, avg(review_score) AS average_review_score FROM latest_reviews GROUP BY order_id
),
traced_item_fact AS (
    SELECT i.row_seq AS item_row_seq, o.row_seq AS order_row_seq,
        i.* EXCLUDE (row_seq), o.* EXCLUDE (row_seq, order_id), customer_key, seller_key,
        product_key, total_payment_value, payment_installments, average_review_score
    FROM raw_order_items i
    LEFT JOIN raw_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
    LEFT JOIN customer_dimension c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN seller_dimension s ON i.seller_id IS NOT DISTINCT FROM s.seller_id
    LEFT JOIN product_dimension p ON i.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN payment_totals t ON i.order_id = t.order_id
    LEFT JOIN review_scores r ON i.order_id = r.order_id
),
item_fact AS (SELECT * EXCLUDE (item_row_seq, order_row_seq) FROM traced_item_fact),
source_columns AS (
    SELECT table_name, column_name, (ordinal_position - 1)::INTEGER AS position,
        (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND column_name <> 'row_seq'
),
source_rows (table_name, row_seq, texts) AS (
    SELECT 'raw_orders', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_products', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_products
    UNION ALL
    SELECT 'raw_sellers', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_customers', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_customers
    UNION ALL
    SELECT 'raw_geolocation', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_geolocation
    UNION ALL
    SELECT 'raw_translation', row_seq, [UNPACK(COLUMNS(* EXCLUDE row_seq)::VARCHAR)]
    FROM raw_translation
),
-- Every value of every raw table as text, with null for NaN.
source_cells AS (
    SELECT table_name, column_name, data_type, row_seq,
        if(data_type = 'double' AND texts[position] LIKE '%nan', NULL, texts[position]) AS value,
        if(data_type IN ('string', 'timestamp_ntz'), NULL, value)::DOUBLE AS number,
        if(data_type = 'timestamp_ntz', value, NULL)::TIMESTAMP AS moment
    FROM source_rows JOIN source_columns USING (table_name)
),
null_tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens
),
split_records AS (
    SELECT r.*, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
        CASE WHEN n_columns IS NULL THEN 'unknown_source'
            WHEN array_to_string(fields, ',') IS DISTINCT FROM record_text THEN 'bad_quoting'
            WHEN len(fields) <> n_columns THEN 'field_count' END AS flaw
    FROM csv_records r
    LEFT JOIN (SELECT DISTINCT table_name, n_columns FROM source_columns) c
        ON source_name = table_name AND table_name <> 'raw_translation'
),
record_cells AS (
    SELECT row_seq, source_name, position, column_name, data_type,
        if(fields[position] LIKE '"%', replace(fields[position][2:-2], '""', '"'), fields[position])
            AS raw_text,
        if(list_contains(tokens, raw_text), NULL, raw_text) AS value,
        value IS NULL OR CASE data_type
            WHEN 'bigint' THEN value SIMILAR TO '-?[0-9]{1,18}'
            WHEN 'decimal(18,2)' THEN value SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?'
            WHEN 'double' THEN value SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
            WHEN 'timestamp_ntz' THEN len(value) = 19 AND value NOT LIKE '0000%'
                AND value IS NOT DISTINCT FROM try_cast(value AS TIMESTAMP)::VARCHAR
            ELSE true END AS is_valid
    FROM split_records JOIN source_columns ON source_name = table_name, null_tokens
    WHERE flaw IS NULL
),
checked_records AS (
    SELECT row_seq, source_name, coalesce(flaw, if(bad IS NULL, NULL, 'bad_value')) AS reason,
        bad AS column_name, record_text, texts
    FROM split_records LEFT JOIN (
        SELECT row_seq, arg_min(column_name, position) FILTER (NOT is_valid) AS bad,
            list(value ORDER BY position) AS texts
        FROM record_cells GROUP BY row_seq
    ) USING (row_seq)
)
