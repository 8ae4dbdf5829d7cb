-- reading latest_copies as dedupe_listings
-- reading exact_prices as parse_listing_prices
-- reading rooms_with_numeric_floors as fill_room_defaults
SELECT * FROM build_bi_mart
