SELECT zip_code_prefix, state, count(*) AS n_rows, first(state) OVER by_use AS usual_state,
    first(count(*)) OVER by_use AS usual_rows
FROM points WHERE zip_code_prefix IS NOT NULL AND state IS NOT NULL GROUP BY zip_code_prefix, state
WINDOW by_use AS (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, state)
QUALIFY state <> usual_state
