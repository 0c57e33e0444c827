-- uses: published_facts
SELECT * EXCLUDE (fact) FROM published_facts WHERE event_type IS NOT NULL
