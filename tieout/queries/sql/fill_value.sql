SELECT arrival_no, quantity, price, total_value FROM {{shared/checked_fills}}
