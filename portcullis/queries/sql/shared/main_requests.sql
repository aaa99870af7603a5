-- The parsed requests of the main site.
SELECT * FROM logged_requests WHERE site = 'BC'
