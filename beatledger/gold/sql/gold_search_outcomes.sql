-- uses: silver_searches
SELECT
    gender, officer_ethnicity, self_ethnicity, object_of_search, outcome,
    count(*) AS total_searches,
    round(count(*) * 10000 / sum(count(*)) OVER (PARTITION BY object_of_search)) / 100 AS percent,
    CASE outcome
        WHEN 'A no further action disposal' THEN 'No Action Taken'
        WHEN 'Community resolution' THEN 'Resolved Informally'
        WHEN 'Arrest' THEN 'Arrested'
        WHEN 'Summons / charged by post' THEN 'Charged by Post'
        WHEN 'Caution (simple or conditional)' THEN 'Given Caution'
        WHEN 'Khat or Cannabis warning' THEN 'Drug Warning'
        WHEN 'Not specified' THEN 'Unknown Outcome'
        WHEN 'Evidence of offences under the Act' THEN 'Evidence Found'
        ELSE 'Other'
    END AS outcome_friendly
FROM silver_searches
GROUP BY gender, officer_ethnicity, self_ethnicity, object_of_search, outcome
