-- The report with every row rendered as an alert would be.
WITH cents AS (
    SELECT *, round(COLUMNS('^(bank_value|exchange_value|value_diff)$'), 2) AS '\1_rounded' FROM {{shared/report}}
), texts AS (
    SELECT *, coalesce(counterparty, 'None') AS party,
        CASE WHEN COLUMNS('(.*)_rounded') < 0 THEN '$-' ELSE '$' END
            || format('{:,}', trunc(abs(COLUMNS('(.*)_rounded')))::HUGEINT)
            || right(COLUMNS('(.*)_rounded')::VARCHAR, 3) AS '\1_text'
    FROM cents
)
SELECT *,
    product || ' | ' || party || chr(10)
        || format('Trade: {:<15} Invoice: {:<15} Diff: {}', bank_value_text, exchange_value_text,
            value_diff_text) AS mail_text,
    '<tr><td>' || array_to_string([
        replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FOR cell IN [product, party, bank_value_text, exchange_value_text, value_diff_text]
    ], '</td><td>') || '</td></tr>' AS html_row
FROM texts
