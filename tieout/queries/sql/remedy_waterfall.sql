WITH cleaned AS {{shared/cleaned_entries}}, on_bank_day AS (
    SELECT * REPLACE (
        coalesce(timezone('Australia/Sydney', timezone('UTC', traded_at))::DATE, trade_date) AS trade_date)
    FROM cleaned
), by_month AS (
    SELECT * REPLACE (date_trunc('month', trade_date) AS trade_date) FROM on_bank_day
)
SELECT 0 AS step_no, 'AS BOOKED' AS remedy, * FROM (WITH entries AS {{table_scan}} FROM {{shared/break_counts}})
UNION ALL
SELECT 1, 'CLEAN NAMES', * FROM (WITH entries AS (FROM cleaned) FROM {{shared/break_counts}})
UNION ALL
SELECT 2, 'BANK DAY', * FROM (WITH entries AS (FROM on_bank_day) FROM {{shared/break_counts}})
UNION ALL
SELECT 3, 'WHOLE MONTH', * FROM (WITH entries AS (FROM by_month) FROM {{shared/break_counts}})
