-- Every raw position with the first rule that removes it, if any, and whether it is one of several complete rows.
WITH marked AS (
    SELECT *, coalesce(outlet_id <> '' AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS is_complete,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false) AS is_placed
    FROM outlet_coordinates
)
SELECT *,
    is_complete AND count(*) OVER same_outlet > 1 AS is_repeated,
    CASE
        WHEN NOT is_complete THEN 'null_in_mandatory_field'
        WHEN row_id > min(row_id) OVER same_outlet THEN 'duplicated_record'
        WHEN NOT is_placed THEN 'latitude_longitude_geo_out_of_bounds'
    END AS reason
FROM marked
WINDOW same_outlet AS (PARTITION BY is_complete, outlet_id)
