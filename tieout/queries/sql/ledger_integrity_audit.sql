SELECT trade_number, fill_sequence, 'completeness' AS finding FROM clearing_trades
WHERE is_complete IS DISTINCT FROM (price IS NOT NULL)
UNION ALL
SELECT trade_number, fill_sequence, 'value_presence' FROM clearing_trades WHERE (price IS NULL) != (total_value IS NULL)
UNION ALL
SELECT trade_number, fill_sequence, 'value' FROM clearing_trades
WHERE abs(total_value - price::DECIMAL(19,4) * quantity) > 0.01
UNION ALL
SELECT trade_number, fill_sequence, 'utc_time' FROM clearing_trades
WHERE trade_date_utc != timezone('UTC', timezone('Australia/Sydney', trade_date_aest::TIMESTAMP))
UNION ALL
SELECT trade_number, fill_sequence, 'stamps' FROM clearing_trades
WHERE created_at IS NULL OR updated_at IS NULL OR updated_at < created_at
