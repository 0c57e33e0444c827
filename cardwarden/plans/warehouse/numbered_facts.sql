-- The facts, numbered so that repeated ones can be told apart.
-- uses: transaction_fact_load
SELECT row_number() OVER () AS fact, * FROM transaction_fact_load
