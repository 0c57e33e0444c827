-- uses: source_histories
SELECT
    client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
    phone, effective_from, effective_to, deleted_flg
FROM source_histories
JOIN client_source
    ON source_table = 'client_source' AND source_key = client_id AND row_dt = batch_dt
