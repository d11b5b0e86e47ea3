-- Each link with the way its market's price and quantity follow the related price.
SELECT DISTINCT *, if(link_kind = 'complement', -1, 1) AS price_response,
    if(link_kind = 'substitute', 1, -1) AS quantity_response
FROM market_links
WHERE market_id <> related_market_id AND link_kind IN ('substitute', 'complement', 'input')
