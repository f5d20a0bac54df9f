-- The keys of both raw feeds, and the narrowest type that holds each key's values.
SELECT
    source,
    json_key,
    count(*) AS objects,
    count(*) - count(kind) AS null_values,
    min(arrived_at) AS first_arrived_at,
    CASE
        WHEN bool_and(kind = 'integer') THEN 'bigint'
        WHEN bool_and(kind IN ('integer', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS inferred_type
FROM (
    SELECT *, CASE
        WHEN json_type(doc, json_key) LIKE '%BIGINT' AND TRY_CAST(doc ->> json_key AS BIGINT) IS NOT NULL THEN 'integer'
        ELSE nullif(json_type(doc, json_key), 'NULL')
    END AS kind
    FROM (SELECT source, arrived_at, doc, unnest(list_distinct(json_keys(doc))) AS json_key FROM raw_texts)
)
GROUP BY source, json_key
