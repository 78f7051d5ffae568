WITH codes AS (
    SELECT DISTINCT request_id, province_code, listed
    FROM archive
    WHERE start_time IS NOT NULL AND province_code IS NOT NULL
),
votes AS (
    SELECT province_code, code, count(*) AS votes, sum(count(*)) OVER (PARTITION BY province_code) AS orders
    FROM codes
    LEFT JOIN (
        SELECT request_id, min(province_code) AS code FROM codes WHERE listed GROUP BY 1 HAVING count(*) = 1
    ) USING (request_id)
    WHERE NOT listed
    GROUP BY province_code, code
),
leaders AS (
    SELECT
        *,
        CASE WHEN votes >= 3 AND 2 * votes > orders THEN code END AS witnessed,
        (
            SELECT min(d.code) FROM dictionary d
            WHERE regexp_replace(trim(d.code, ' '), '^0+(.)', '\1') = regexp_replace(trim(province_code, ' '), '^0+(.)', '\1')
            HAVING count(*) = 1
        ) AS respelled
    FROM votes
    QUALIFY row_number() OVER (PARTITION BY province_code ORDER BY code IS NULL, votes DESC, code) = 1
)
SELECT
    province_code,
    orders::BIGINT AS orders,
    d.code AS suggested_code,
    d.name AS suggested_name,
    CASE WHEN respelled IS NOT NULL THEN 'spelling' WHEN witnessed IS NOT NULL THEN 'witnesses' END AS reason,
    CASE WHEN leaders.code IS NULL THEN 0 ELSE votes / orders END AS agreement
FROM leaders LEFT JOIN dictionary d ON d.code = coalesce(respelled, witnessed)
