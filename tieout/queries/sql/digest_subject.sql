SELECT DISTINCT subject FROM {{alert_digest}}
