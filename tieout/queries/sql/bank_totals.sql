SELECT product, counterparty, trade_date, direction,
    sum(quantity)::DECIMAL(25,4) AS bank_qty, sum(amount)::DECIMAL(25,4) AS bank_value, count(*) AS bank_record_count,
    string_agg(source_id || '-' || fill_sequence, ', ' ORDER BY source_id, fill_sequence) AS bank_refs
FROM {{table_scan}} WHERE side = 'BANK' GROUP BY ALL
