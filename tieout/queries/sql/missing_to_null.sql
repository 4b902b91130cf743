SELECT arrival_no, CASE WHEN COLUMNS(* EXCLUDE (arrival_no, batch_id, received_at)) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(* EXCLUDE (arrival_no, batch_id, received_at)) END
FROM bank_fills
