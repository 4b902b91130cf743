SELECT message_no, unique_id, count(*) AS deliveries, reasons
FROM {{shared/checked_messages}}
WHERE reasons IS NOT NULL
GROUP BY ALL
