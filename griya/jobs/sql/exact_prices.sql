SELECT row_seq, price_exact AS price FROM parse_listing_prices
