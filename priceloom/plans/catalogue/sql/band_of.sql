-- The band of the price @1.
CASE WHEN @1 IS NULL THEN 'Unknown'
     WHEN @1 <= 0 THEN 'Free'
     WHEN @1 < 10 THEN 'Cheap (<$10)'
     WHEN @1 < 30 THEN 'Mid ($10-$29.99)'
     ELSE 'Premium ($30+)' END
