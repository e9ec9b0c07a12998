SELECT * FROM {{mart_pricing_by_month}}
