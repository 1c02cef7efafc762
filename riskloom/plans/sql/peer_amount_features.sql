-- uses: scoped_windows
SELECT transaction_id, merchant_category, peer_median, peer_amount_ratio FROM scoped_windows WHERE scope = 'all'
