-- "cells" has a key, the struct "place", and a text "value".
inferred AS (
    SELECT place,
           count(value) AS filled,
           count(*) FILTER (NOT regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *'))
               AS non_numbers,
           CASE WHEN filled = 0 OR non_numbers > 0 THEN 'string'
                WHEN bool_or(contains(value, '.')) OR count(try_cast(value AS BIGINT)) < filled
                    THEN 'double'
                WHEN count(try_cast(value AS INTEGER)) < filled THEN 'bigint'
                ELSE 'int' END AS inferred_type
    FROM cells
    GROUP BY place
)
