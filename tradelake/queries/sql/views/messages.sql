-- The raw messages that typing starts from.
SELECT * FROM bronze_trades
