WITH found AS (
    SELECT 'BANK' AS side, unnest(string_split(reasons, ',')) AS reason FROM {{shared/checked_fills}}
    UNION ALL
    SELECT 'EXCHANGE', unnest(string_split(reasons, ',')) FROM {{shared/checked_messages}}
)
SELECT side, split_part(reason, ':', 1) AS field_name, split_part(reason, ':', 2) AS fault, count(*) AS row_count
FROM found GROUP BY ALL
