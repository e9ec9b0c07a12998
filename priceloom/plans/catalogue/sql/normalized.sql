-- The text @1, trimmed, with each run of white space as one space.
trim(regexp_replace(coalesce(@1, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')
