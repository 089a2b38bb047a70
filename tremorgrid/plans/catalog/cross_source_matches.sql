-- The pairs of reports that are each other's closest counterpart.
SELECT *
FROM {{same_quake_pairs}}
QUALIFY row_number() OVER (PARTITION BY afad_id ORDER BY abs(seconds_apart), usgs_id) = 1
    AND row_number() OVER (PARTITION BY usgs_id ORDER BY abs(seconds_apart), afad_id) = 1
