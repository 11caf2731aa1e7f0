-- Typed forms out of JSON payloads. DuckDB's reader allows trailing commas and NaN, so those are refused by pattern.
WITH requests AS (
    SELECT DISTINCT request_id,
        CASE WHEN json_valid(payload)
            AND regexp_matches(payload, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN payload END AS body
    FROM application_requests
), members AS (
    SELECT request_id, member.key, arg_max(member.type, member.id) AS kind,
        arg_max_null(member.value ->> '$', member.id) AS content
    FROM requests, json_each(body) AS member
    GROUP BY ALL
), typed AS (
    SELECT request_id,
        map_from_entries(list((key, if(kind = 'VARCHAR', content, NULL)))) AS texts,
        map_from_entries(list((key, if(regexp_full_match(content, ' *-?[0-9]+ *'), content, NULL)))) AS numbers
    FROM members
    GROUP BY request_id
)
SELECT request_id, body IS NULL AS is_malformed,
    texts['education'] AS education,
    texts['self_employed'] AS self_employed,
    try_cast(numbers['no_of_dependents'] AS INT) AS no_of_dependents,
    try_cast(numbers['income_annum'] AS BIGINT) AS income_annum,
    try_cast(numbers['loan_amount'] AS BIGINT) AS loan_amount,
    try_cast(numbers['loan_term'] AS INT) AS loan_term,
    try_cast(numbers['cibil_score'] AS INT) AS cibil_score,
    try_cast(numbers['residential_assets_value'] AS BIGINT) AS residential_assets_value,
    try_cast(numbers['commercial_assets_value'] AS BIGINT) AS commercial_assets_value,
    try_cast(numbers['luxury_assets_value'] AS BIGINT) AS luxury_assets_value,
    try_cast(numbers['bank_asset_value'] AS BIGINT) AS bank_asset_value
FROM requests
LEFT JOIN typed USING (request_id)
