WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(row_seq)) AS customer_key
    FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
),
person_keys AS (
    SELECT customer_unique_id, row_number() OVER (ORDER BY min(row_seq)) AS person_key
    FROM raw_customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT customer_id, customer_key, customer_unique_id, person_key
FROM customer_keys JOIN first_customers USING (customer_id)
LEFT JOIN person_keys USING (customer_unique_id)
