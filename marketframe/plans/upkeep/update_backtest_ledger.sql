WITH ${merged_bars},
old_ledger AS (
    WITH bars AS (FROM loaded),
    ${ledger}
    SELECT trade_date, gross_value AS gross_before FROM ledger
),
new_ledger AS (
    WITH bars AS (FROM merged),
    ${ledger}
    SELECT * FROM ledger
)
SELECT * FROM new_ledger LEFT JOIN old_ledger USING (trade_date)
