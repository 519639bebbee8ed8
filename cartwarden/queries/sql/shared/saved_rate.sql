-- The enclosing row's saved amount as a percentage of its total value, halves rounded away from zero.
SELECT
    sign(total_saved_amount) * sign(total_transaction_value) * (
        (abs(total_saved_amount::HUGEINT) * 20000 + abs(total_transaction_value))
        // nullif(2 * abs(total_transaction_value::HUGEINT), 0)
    ) / 100
