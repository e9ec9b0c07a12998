-- The day that the normalised text @1 spells.
CASE WHEN regexp_full_match(
    @1,
    '([A-Za-z]+ \d\d?, |\d\d? [A-Za-z]+,? |[A-Za-z]+ |\d\d?/\d\d?/|)\d{4}'
    || '|\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|-\d\d-\d\dT\d\d:\d\d:\d\d)'
) THEN list_filter(
    [try_strptime(@1, [
        '%b %d, %Y', '%B %d, %Y', '%d %b, %Y', '%d %B, %Y', '%d %b %Y', '%d %B %Y', '%b %Y',
        '%B %Y', '%m/%d/%Y', '%d/%m/%Y', '%Y/%m/%d', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y'
    ])::DATE],
    lambda found: year(found) BETWEEN 1678 AND 2261
)[1] END
