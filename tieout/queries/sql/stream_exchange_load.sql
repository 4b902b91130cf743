SELECT * EXCLUDE (message_no), message_no
FROM {{exchange_load}} ANTI JOIN exchange_trades USING (unique_id)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY message_no) = 1
