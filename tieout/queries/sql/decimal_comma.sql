SELECT arrival_no, quantity_read AS quantity, price_read AS price, fee_read AS fee FROM {{shared/checked_fills}}
