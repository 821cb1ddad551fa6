SELECT * FROM watched_shares
