SELECT _id,
       round((100 * availability_365::BIGINT / 365)::DECIMAL(30, 8), 2)::DOUBLE AS pct_available
FROM facts
