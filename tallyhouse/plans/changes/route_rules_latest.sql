-- The rules in force after the whole feed.
SELECT * FROM final_rules
