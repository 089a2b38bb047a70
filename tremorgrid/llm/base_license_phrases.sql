WITH worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words,
           list_filter(list_transform(words, lambda word, i: {'start': i - 1, 'label': CASE
               WHEN word = 'under' AND words[i + 1:i + 3] = ['the', 'mit', 'license'] THEN 'mit'
               WHEN word = 'apache' AND words[i + 1:i + 3] = ['license', 'version', '2'] THEN 'apache-2'
               WHEN word = 'cc' AND words[i + 1:i + 2] = ['by', 'nc'] THEN 'cc-by-nc'
           END}), lambda place: place.label IS NOT NULL) AS places
    FROM worded
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM labelled
