SELECT seq, raw_share, share FROM {{typed_uploads}} u WHERE share <= 0 OR share > 1
