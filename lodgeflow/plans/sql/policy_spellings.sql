SELECT cancellation_policy, count(*) AS listing_count, lower(cancellation_policy) AS policy
FROM dimensions GROUP BY ALL
