SELECT arrival_seq, value, reason FROM {{shared/inspected_messages}} WHERE reason IS NOT NULL
