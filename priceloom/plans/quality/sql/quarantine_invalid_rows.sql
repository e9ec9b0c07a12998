WITH checked AS MATERIALIZED {{typed_rows games_raw}}
SELECT row_id, 'blank_name' AS fault, game_name AS raw_value FROM checked WHERE Name = ''
UNION ALL SELECT row_id, 'no_price', raw_price FROM checked WHERE Price IS NULL
UNION ALL SELECT row_id, 'negative_price', raw_price FROM checked WHERE Price < 0
UNION ALL SELECT row_id, 'no_date', release_date FROM checked WHERE release_day IS NULL
UNION ALL SELECT row_id, 'bad_positive', positive FROM checked
          WHERE positive_number IS NULL OR positive_number != abs(trunc(positive_number))
UNION ALL SELECT row_id, 'bad_negative', negative FROM checked
          WHERE negative_number IS NULL OR negative_number != abs(trunc(negative_number))
UNION ALL SELECT row_id, 'bad_owners', estimated_owners FROM checked
          WHERE {{normalized estimated_owners}} != '' AND owners_low IS NULL
