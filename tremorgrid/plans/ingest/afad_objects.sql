-- Every object of the national service's answers that are arrays of objects.
WITH arrays AS (
    SELECT response_id, fetched_at, json_extract(if(json_valid(body), body, NULL), '$[*]') AS items FROM afad_responses
)
SELECT response_id, fetched_at, generate_subscripts(items, 1)::INT - 1 AS record_no, unnest(items) AS item
FROM arrays
WHERE len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
