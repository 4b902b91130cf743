SELECT arrival_no, is_complete FROM {{shared/checked_fills}}
