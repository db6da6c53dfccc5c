"""Column expressions used by the statistics: periods, attained age, rounded
percentages and ratios, and the Skellam tail probability of the release test."""
