SELECT unnest([1, 2, 3, 4]) AS row_no,
       unnest(['all_three', 'wifi', 'breakfast', 'cable_tv']) AS category,
       unnest([count(*) FILTER (has_wifi AND has_breakfast AND has_cable_tv),
               count(*) FILTER (has_wifi),
               count(*) FILTER (has_breakfast),
               count(*) FILTER (has_cable_tv)]) AS listing_count
FROM families
