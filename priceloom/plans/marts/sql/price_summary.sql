-- The four published statistics of Price, as an aggregate.
struct_pack(
    avg_price := round_even(avg(Price) * 100, 0) / 100,
    median_price := round_even(median(Price) * 100, 0) / 100,
    min_price := round_even(min(Price) * 100, 0) / 100,
    max_price := round_even(max(Price) * 100, 0) / 100
)
