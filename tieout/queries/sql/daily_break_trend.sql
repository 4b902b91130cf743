WITH report AS {{shared/report}}, calendar AS (
    SELECT product, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM report GROUP BY product
), days AS (
    SELECT product, trade_date, count(recon_status) AS contracts, count(*) FILTER (is_break) AS breaks,
        coalesce(sum(abs(value_diff)), 0) AS gross_diff
    FROM calendar LEFT JOIN report USING (product, trade_date) GROUP BY ALL
)
SELECT *, (sum(contracts) OVER w)::BIGINT AS contracts_7d, (sum(breaks) OVER w)::BIGINT AS breaks_7d,
    sum(gross_diff) OVER w AS gross_diff_7d, breaks_7d / nullif(contracts_7d, 0) AS break_rate_7d
FROM days
WINDOW w AS (PARTITION BY product ORDER BY trade_date RANGE INTERVAL 6 DAYS PRECEDING)
