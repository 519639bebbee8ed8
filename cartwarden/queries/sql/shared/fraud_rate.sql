-- The enclosing row's fraud cases as a percentage of its transactions, halves rounded up.
SELECT (total_fraud_cases * 20000 + total_transactions) // (2 * total_transactions) / 100
