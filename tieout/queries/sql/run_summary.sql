SELECT * EXCLUDE (grain, product, trade_month) FROM {{summary_subtotals}} WHERE grain = 'TOTAL'
