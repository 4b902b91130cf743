WITH cells AS (
    FROM {{missing_to_null}} UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(* EXCLUDE (arrival_no))))
)
SELECT date_trunc('month', received_at)::DATE AS received_month, field_name, count(*) AS row_count,
    count(*) FILTER (content IS NULL) AS missing_count,
    count(*) FILTER (contains(reasons, field_name || ':malformed')) AS malformed_count,
    count(*) FILTER (contains(reasons, field_name || ':range')) AS out_of_range_count,
    count(DISTINCT content) AS distinct_count,
    max(length(content))::INT AS max_length
FROM cells JOIN {{shared/checked_fills}} USING (arrival_no)
GROUP BY ALL
