SELECT *, price > 5 * peer_median::DECIMAL(30, 2) OR 5 * price::DECIMAL(30, 2) < peer_median
              AS is_outlier
FROM (
    SELECT _id, price, count(*) OVER peers AS peer_count,
           rank() OVER (peers ORDER BY price) - 1 AS cheaper_count,
           quantile_disc(price, 0.5) OVER peers AS peer_median
    FROM listings WHERE price IS NOT NULL AND market <> '' AND room_type <> ''
    WINDOW peers AS (PARTITION BY market, room_type)
)
WHERE peer_count >= 5
