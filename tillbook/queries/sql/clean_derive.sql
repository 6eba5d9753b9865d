SELECT * EXCLUDE (disposition, reject_reason, copies) FROM ${clean_raw_feed} WHERE disposition = 'clean'
