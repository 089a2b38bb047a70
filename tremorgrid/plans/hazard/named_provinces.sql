-- The provinces with their trimmed names.
SELECT il, regexp_replace(il, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g') AS il_adi, rings
FROM provinces
