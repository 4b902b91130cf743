-- The entries that the table linked does not mention.
FROM {{table_scan}} e
WHERE NOT EXISTS (FROM linked l WHERE l.trade_number = e.source_id AND l.fill_sequence = e.fill_sequence)
    AND (side = 'BANK' OR source_id NOT IN (SELECT unique_id FROM linked))
