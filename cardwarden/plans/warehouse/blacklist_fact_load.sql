SELECT nullif(passport_num, '') AS passport_num, entry_dt, batch_dt
FROM blacklist_drops AS today
WHERE entry_dt > (
    SELECT coalesce(max(entry_dt), '-infinity') FROM blacklist_drops WHERE batch_dt < today.batch_dt
)
