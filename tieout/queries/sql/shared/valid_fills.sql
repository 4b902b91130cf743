FROM {{shared/checked_fills}} WHERE reasons IS NULL
