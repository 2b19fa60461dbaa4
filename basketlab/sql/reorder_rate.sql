SELECT ((20000 * sum(reordered) + count(*)) // (2 * count(*))) / 100.0 AS reorder_rate_pct FROM w_prior
