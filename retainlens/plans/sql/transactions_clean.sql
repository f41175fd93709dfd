-- uses: tx
SELECT * FROM tx_clean
