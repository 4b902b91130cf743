SELECT * EXCLUDE (critical_alerts, total_discrepancy_amount) FROM {{run_summary}}
