-- Deduplicated observations (earliest delivery per obs_id) with the parsed date `ts`
-- (UTC, naive) and the numeric columns as finite doubles (`*_x`).
WITH o AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at) = 1
),
op AS (
    SELECT o.*,
        CASE
            WHEN regexp_matches(trim(obs_date), '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s?(Z|[+-]\d{2}:?\d{2})?)?$')
                THEN try_cast(trim(obs_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_matches(trim(obs_date), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(trim(obs_date), '%m/%d/%Y')
            WHEN regexp_matches(trim(obs_date), '^\d{4}/\d{1,2}/\d{1,2}$') THEN try_strptime(trim(obs_date), '%Y/%m/%d')
            WHEN regexp_matches(trim(obs_date), '^\d{1,2} [A-Za-z]{3} \d{4}$') THEN try_strptime(trim(obs_date), '%d %b %Y')
        END AS ts,
        CASE WHEN isfinite(sales) THEN sales END AS sales_x,
        CASE WHEN isfinite(price) THEN price END AS price_x,
        CASE WHEN isfinite(list_price) THEN list_price END AS list_price_x,
        quantity::DOUBLE AS quantity_x,
        CASE WHEN isfinite(discount) THEN discount END AS discount_x
    FROM o
)
