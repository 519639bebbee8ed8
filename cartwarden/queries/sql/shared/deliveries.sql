-- The valid messages, resends included, with their verdicts.
SELECT * EXCLUDE (value, reason, verdict), verdict AS status
FROM {{shared/inspected_messages}}, LATERAL {{shared/judge_order}}
WHERE reason IS NULL
