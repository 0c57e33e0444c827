-- The wording of each rule code in the report's exports.
SELECT * FROM (VALUES
    ('PASSPORT', 'Совершение операции при просроченном или заблокированном паспорте'),
    ('CONTRACT', 'Совершение операции при недействующем договоре'),
    ('CITY', 'Совершение операции в разных городах в течение одного часа'),
    ('AMOUNT', 'Попытка подбора суммы')
) AS labels (event_type, wording)
