SELECT * EXCLUDE (merged) FROM rate_limit_rankings WHERE NOT merged
