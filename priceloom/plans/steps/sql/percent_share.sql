SELECT *, round_even((100 - free_pct) * 100, 0) / 100 AS paid_pct
FROM (SELECT Genre, round_even(free_pct * 100, 0) / 100 AS free_pct FROM {{group_flag_share}})
