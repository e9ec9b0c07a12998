-- The split into free and paid games, as an aggregate.
struct_pack(
    total_games := count(*),
    free_games := count(*) FILTER (IsFree),
    paid_games := count(*) FILTER (NOT IsFree),
    free_pct := printf('%.2f', count(*) FILTER (IsFree) / greatest(count(*), 1) * 100)::DOUBLE,
    paid_pct := printf('%.2f', count(*) FILTER (NOT IsFree) / greatest(count(*), 1) * 100)::DOUBLE
)
