WITH cleaned AS {{shared/cleaned_entries}}, fills AS (
    SELECT *, source_id AS trade_number, amount AS total_value FROM cleaned WHERE side = 'BANK'
), trades AS (
    SELECT *, source_id AS unique_id, price AS trade_price FROM cleaned WHERE side = 'EXCHANGE'
)
SELECT * EXCLUDE (bank_refs, exch_refs, bank_records, exchange_records, is_break, is_critical), (
    SELECT count(DISTINCT spelling) FROM cleaned c
    WHERE c.product = r.product AND c.counterparty IS NOT DISTINCT FROM r.counterparty
        AND c.trade_date = r.trade_date AND c.direction = r.direction AND r.recon_status != 'MISSING IN ' || c.side
) AS spellings
FROM {{shared/compared}} r
