SELECT
    card_num, account_num, strftime(starts, '%Y-%m-%d %H:%M:%S') AS effective_from,
    lead(effective_from, 1, '5999-12-31 00:00:00') OVER (PARTITION BY card_num ORDER BY starts)
        AS effective_to,
    deleted_flg
FROM (
    SELECT card_num, account_num, effective_from AS starts, deleted_flg
    FROM stored_card_hist
    QUALIFY row_number() OVER (
        PARTITION BY card_num, effective_from ORDER BY deleted_flg DESC, account_num DESC NULLS LAST
    ) = 1
)
