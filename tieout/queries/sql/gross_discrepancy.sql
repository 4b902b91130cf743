SELECT total_discrepancy_amount FROM {{run_summary}}
