SELECT market, (row_number() OVER (PARTITION BY market ORDER BY cost, _id))::INT AS row_no, _id,
       cost::DOUBLE AS total_cost
FROM (
    SELECT _id, d.market,
           round(3 * price::DECIMAL(30, 2) + greatest(cleaning.amount, 0)
               + 3 * greatest(extra.amount, 0)::DECIMAL(19, 2)
                   * greatest(4 - coalesce(included.amount, 1), 0), 2) AS cost
    FROM facts JOIN dimensions d USING (_id) JOIN families USING (_id)
    LEFT JOIN amounts cleaning ON cleaning.text = cleaning_fee['$numberDecimal']
    LEFT JOIN amounts extra ON extra.text = extra_people['$numberDecimal']
    LEFT JOIN amounts included ON included.text = guests_included['$numberDecimal']
    WHERE d.market <> '' AND accommodates >= 4 AND price > 0 AND has_wifi
      AND coalesce(TRY_CAST(regexp_extract(minimum_nights, '^\d+$') AS DOUBLE) <= 3, true)
      AND coalesce(TRY_CAST(regexp_extract(maximum_nights, '^\d+$') AS DOUBLE) >= 3, true)
)
QUALIFY row_no <= 5
