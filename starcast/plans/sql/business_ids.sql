-- Every business that any source knows.
SELECT business_id FROM businesses
UNION SELECT business_id FROM checkins
UNION SELECT business_id FROM photos
