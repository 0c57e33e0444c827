-- uses: client_history
SELECT
    client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
    phone, strftime(min(effective_from), '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(max(effective_to), '%Y-%m-%d %H:%M:%S') AS effective_to, deleted_flg,
    count(*) AS version_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY client_id ORDER BY effective_from) - row_number() OVER (
            PARTITION BY client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
                passport_valid_to, phone, deleted_flg
            ORDER BY effective_from
        ) AS run
    FROM client_history
)
GROUP BY client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
    passport_valid_to, phone, deleted_flg, run
