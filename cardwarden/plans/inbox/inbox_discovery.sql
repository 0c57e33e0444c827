SELECT
    file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    regexp_extract(name, '^(transactions|terminals|passport_blacklist)') AS kind,
    try_strptime(regexp_extract(name, '_([0-9]{8})\.(csv|xlsx)$', 1), '%d%m%Y')::DATE AS batch_dt,
    octet_length(file_bytes) AS size_bytes
FROM (SELECT *, string_split(file_path, '/')[-1] AS name FROM inbox_files)
WHERE name GLOB 'transactions*.csv' OR name GLOB 'terminals*.xlsx'
    OR name GLOB 'passport_blacklist*.xlsx'
