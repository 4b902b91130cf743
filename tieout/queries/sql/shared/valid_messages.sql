FROM {{shared/checked_messages}} WHERE reasons IS NULL
