-- The stored orders with the outcome of today's rules.
SELECT * FROM stored_orders, LATERAL {{shared/judge_order}}
