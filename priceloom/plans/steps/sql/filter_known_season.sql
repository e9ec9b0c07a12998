SELECT Name, ReleaseSeason
FROM {{games}}
WHERE ReleaseSeason IN ('Winter', 'Spring', 'Summer', 'Fall')
