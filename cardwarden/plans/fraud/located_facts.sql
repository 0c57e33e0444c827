-- uses: numbered_facts, terminal_history
SELECT f.*, terminal_city AS city, deleted_flg AS terminal_flg
FROM numbered_facts AS f
LEFT JOIN terminal_history
    ON terminal_id = terminal AND effective_from <= trans_date AND trans_date < effective_to
