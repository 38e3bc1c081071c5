CASE WHEN f IS NULL OR f = [''] THEN 0 ELSE len(f) END AS field_count,
CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[1] >= '0001'
     THEN try_cast(f[1] AS DATE) END AS trade_date,
CASE WHEN regexp_full_match(f[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(f[2] AS DOUBLE)) THEN try_cast(f[2] AS DOUBLE) END AS open_price,
CASE WHEN regexp_full_match(f[6], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(f[6] AS DOUBLE)) THEN try_cast(f[6] AS DOUBLE) END AS adj_close
