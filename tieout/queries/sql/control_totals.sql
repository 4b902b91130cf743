SELECT side, date_trunc('month', trade_date)::DATE AS trade_month,
    count(*) AS source_rows, sum(quantity)::DECIMAL(25,4) AS source_quantity, coalesce(sum(amount), 0) AS source_value,
    count(*) FILTER (NOT is_break) AS matched_rows, coalesce(sum(amount) FILTER (NOT is_break), 0) AS matched_value,
    count(*) FILTER (is_break) AS break_rows, coalesce(sum(amount) FILTER (is_break), 0) AS break_value
FROM {{shared/reported_entries}} GROUP BY ALL
