SELECT product, counterparty, trade_date, direction, recon_status, value_diff,
    sha256('audit|' || product || '|' || coalesce(counterparty, '') || '|' || trade_date || '|' || direction) AS ticket,
    count(*) OVER w AS stratum_rows, stratum_rows / least(stratum_rows, 25) AS weight
FROM {{shared/report}}
WINDOW w AS (PARTITION BY recon_status, date_trunc('month', trade_date))
QUALIFY row_number() OVER (w ORDER BY ticket, product, counterparty NULLS FIRST, trade_date, direction) <= 25
