-- Aggregate: the worst rated severity of a group, ignoring case.
coalesce(['critical', 'high', 'medium', 'low'][
    min(list_position(['critical', 'high', 'medium', 'low'], lower(severity)))], 'unknown')
