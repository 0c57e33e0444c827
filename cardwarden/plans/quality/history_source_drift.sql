-- uses: source_rows, source_histories
WITH attribute_names (source_table, names) AS (
    VALUES
        ('card_source', ['account']),
        ('account_source', ['valid_to', 'client']),
        ('client_source', ['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
            'passport_valid_to', 'phone'])
), latest AS (
    SELECT * FROM source_rows QUALIFY batch_dt = max(batch_dt) OVER (PARTITION BY source_table)
), stored AS (
    SELECT source_table, source_key, attributes AS stored_attributes, deleted_flg
    FROM source_histories JOIN source_rows USING (source_table, source_key)
    WHERE row_dt = batch_dt AND effective_to = '5999-12-31'
)
SELECT
    source_table, source_key,
    CASE deleted_flg WHEN 'N' THEN 'STALE' WHEN 'Y' THEN 'DELETED' ELSE 'MISSING' END AS drift,
    CASE WHEN deleted_flg = 'N' THEN array_to_string(list_sort(list_filter(
        names, lambda name, i: attributes[i] IS DISTINCT FROM stored_attributes[i]
    )), ',') END AS differing_columns
FROM latest
JOIN attribute_names USING (source_table)
LEFT JOIN stored USING (source_table, source_key)
WHERE deleted_flg IS DISTINCT FROM 'N' OR attributes IS DISTINCT FROM stored_attributes
