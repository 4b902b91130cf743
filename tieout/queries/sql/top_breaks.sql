SELECT product, (row_number() OVER w)::INT AS break_rank, counterparty, trade_date, direction, recon_status,
    quantity_diff, value_diff, abs(value_diff) / nullif(sum(abs(value_diff)) OVER (PARTITION BY product),
        0) AS share_of_product
FROM {{shared/report}} WHERE is_break
WINDOW w AS (PARTITION BY product ORDER BY abs(value_diff) DESC, counterparty NULLS FIRST, trade_date, direction,
    recon_status)
QUALIFY break_rank <= 10
