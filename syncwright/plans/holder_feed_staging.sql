-- Flat, duplicate-free client feed.
SELECT DISTINCT seq, op, client_id,
       struct_extract("before", 'last_name'), struct_extract("before", 'first_name'), struct_extract("before", 'modified_date'),
       struct_extract("after", 'last_name'), struct_extract("after", 'first_name'), struct_extract("after", 'modified_date'), commit_time, arrival_time
FROM holder_feed
