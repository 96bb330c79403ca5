SELECT *, z_closing_rank - z_opening_rank AS rank_diff FROM $history_preprocess
