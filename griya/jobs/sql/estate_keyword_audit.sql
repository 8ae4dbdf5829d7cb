SELECT amenity, regexp_matches(amenity, 'lapangan|gym|jogging|playground|one gate system') AS matches_keyword,
       count(*) AS ads, count(*) FILTER (komplek = 0) AS unflagged_ads
FROM ad_amenities JOIN normalize_listing_labels USING (row_seq)
WHERE regexp_matches(regexp_replace(amenity, '[ -]', '', 'g'), 'lapangan|gym|jogging|playground|onegatesystem')
GROUP BY amenity
